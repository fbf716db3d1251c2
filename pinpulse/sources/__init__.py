"""Sources and sinks: the raw feed tables, CSV chunk folders and result tables."""

from pinpulse.sources.feeds import RegistryInput, read_registry
from pinpulse.sources.sinks import RunWriter, latest_run, read_table, write_delimited

__all__ = ["RegistryInput", "read_registry", "RunWriter", "latest_run", "read_table", "write_delimited"]
