"""License scan: winnowed fingerprints find candidates, banded alignment confirms them.

Texts are reduced to letters and digits.  Of every few neighbouring runs of
characters the one with the least hash is a fingerprint, so any shared passage
of ``RUN + WINDOW - 1`` characters shares one.  An index from fingerprints to
license templates gives places in a document where a template may lie; there
the two are aligned within a narrow band, which allows for small changes.  Of
several templates that match in one place, the best is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pinpulse.llm.shingles import chunks, mix

RUN = 12
WINDOW = 5
BAND = 24
_U64 = np.uint64
#: Notices as their licenses word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "MIT": "Released under the MIT License",
    "MIT permission": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC BY-NC 4.0": "Licensed under CC BY-NC 4.0",
    "CC BY 4.0": "Licensed under CC BY 4.0",
    "CC BY-SA 4.0": "Licensed under CC BY-SA 4.0",
}
#: Letters and digits that a short notice must hold, since the rest of it fits other licenses too.
TELLING = {
    "Apache-2.0": "apache",
    "MIT": "mit",
    "GPL-3.0": "gnu",
    "CC BY-NC 4.0": "bync",
    "CC BY 4.0": "by40",
    "CC BY-SA 4.0": "bysa",
}


def _plain(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Letters (A-Z lower-cased), digits and non-ASCII bytes of a text, and where they stand."""
    data = np.frombuffer(raw, np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    at = np.flatnonzero(((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128))
    return data[at], at


def fingerprints(plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of the runs of ``RUN`` characters, and where they begin."""
    n = len(plain) - RUN + 1
    if n < 1:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    value = np.zeros(n, _U64)
    for j in range(RUN):
        value = value * _U64(0x100000001B3) + plain[j : j + n]
    value = mix(value)
    width = min(WINDOW, n)
    least = value[: n - width + 1].copy()
    for j in range(1, width):
        np.minimum(least, value[j : j + len(least)], out=least)
    chosen = np.zeros(n, bool)
    for j in range(width):
        chosen[j : j + len(least)] |= value[j : j + len(least)] == least
    at = np.flatnonzero(chosen)
    return value[at], at


def align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best local alignment near ``text[i + shift] == template[i]``: matched characters, start and end in ``text``.

    A match counts 1, a change or a gap -1.  Score, matches and start, each below
    2 ** 20, are packed into one number, so that the best of several also brings
    its own.
    """
    width = 2 * BAND + 1
    one, match = 1 << 40, (1 << 40) + (1 << 20)
    spots = np.arange(width)
    padded = np.full(len(template) + width, 0, np.uint8)
    low = shift - BAND
    a, b = max(0, low), max(0, min(len(text), low + len(padded)))
    padded[a - low : b - low] = text[a:b]
    row, best, end = np.zeros(width, np.int64), 0, 0
    for i, c in enumerate(template):
        fresh = np.maximum(i + spots + 1, 0)  # an alignment that begins here
        same = padded[i : i + width] == c
        kept = np.where(row >> 40 > 0, row, fresh)
        new = np.where(same, kept + match, row - one)
        new[:-1] = np.maximum(new[:-1], row[1:] - one)
        new = np.maximum.accumulate(new + spots * one) - spots * one
        row = np.where(new >> 40 > 0, new, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), i + top + 1
    return (best >> 20) & 0xFFFFF, max(0, low + (best & 0xFFFFF) - 1), low + end


def best_per_place(found: list[tuple]) -> list[tuple]:
    """Of notices (coverage, matched, start, end, ...) that overlap, the best covered and then the longest."""
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda n: (-n[0], -n[1], n[2:])):
        if all(notice[3] <= other[2] or notice[2] >= other[3] for other in kept):
            kept.append(notice)
    return sorted(kept, key=lambda n: n[2])


def _scanner(templates: dict[str, str], least: float):
    plain = {name: _plain(text.encode())[0] for name, text in templates.items()}
    names = list(plain)
    entries = [(h, k, at) for k, name in enumerate(names) for h, at in zip(*(x.tolist() for x in fingerprints(plain[name])))]
    entries.sort()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.array([e[0] for e in entries], _U64)
        for batch in batches:
            found = []
            for start, raw in chunks(batch["text"].tolist()):
                for doc_id, one in zip(batch["doc_id"].iloc[start:], raw):
                    text, at = _plain(one)
                    prints, places = fingerprints(text)
                    first, last = np.searchsorted(keys, prints), np.searchsorted(keys, prints, side="right")
                    tries: dict[int, list[int]] = {}
                    for i in np.flatnonzero(last > first):
                        for _, k, offset in entries[first[i] : last[i]]:
                            tries.setdefault(k, []).append(int(places[i]) - offset)
                    notices = []
                    for k, shifts in tries.items():
                        telling = TELLING.get(names[k], "").encode()
                        done = None
                        for shift in sorted(shifts):
                            if done is not None and shift - done <= BAND:
                                continue
                            done = shift
                            matched, a, b = align(plain[names[k]], text, shift)
                            if matched >= least * len(plain[names[k]]) and telling in text[a:b].tobytes():
                                notices.append((matched / len(plain[names[k]]), matched, int(at[a]), int(at[b - 1]) + 1, names[k]))
                    for coverage, _, *span, name in best_per_place(notices):
                        found.append((doc_id, name, coverage, *(len(one[:x].decode("utf-8", "ignore")) for x in span)))
            yield pd.DataFrame(found, columns=["doc_id", "license", "coverage", "start", "end"])

    return scan


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """License notices in ``docs`` (doc_id, text): doc_id, license, coverage, start, end.

    One row for each place where at least ``least`` of a template is matched, with
    the best template there; ``start`` and ``end`` are character positions in the
    text.  Templates have from ``RUN`` to about a million letters and digits.  Null and empty texts have no
    notices; repeated rows are reported each; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _scanner(templates, least), "doc_id long, license string, coverage double, start long, end long"
    )
