"""Incremental jobs: deliveries merged into daily tables as chunk files land."""
