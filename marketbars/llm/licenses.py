"""Licence notices in texts: windows retrieve templates by MinHash bands, shingles verify them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm.common import read_documents, texts

GPL_HEADER = ("{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
              "as published by the Free Software Foundation, {}version {} of the License{}")
CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "shared")
LINKS = ("", "the ", "a ", "an ", "the terms of the ", "the terms and conditions of the ")

#: Opening notices and grants of common licences.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "MIT-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
}
#: Names that follow "licensed under the" and its like.
NAMES = {
    "MIT": ["MIT", "MIT License", "MIT Licence", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0 License", "Apache Version 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License", "BSD-style license",
            "New BSD License", "Simplified BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, v. 2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"],
    "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"], "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
}


def wordings() -> dict[str, list[str]]:
    """Licence names with every wording of their notices."""
    notices, names = {k: list(v) for k, v in NOTICES.items()}, {k: list(v) for k, v in NAMES.items()}
    for short, word, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
        full = f"GNU {word}General Public License"
        names[short] = [short, f"GNU {short}", full]
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            notices.setdefault(name, []).extend(
                GPL_HEADER.format(what, ":", word, either, version, later) for what in ("This program", "This library", "This file")
                for either, later in (("either ", ", or (at your option) any later version"), ("", "")))
            names[name] = [f"{base}{join}{v}" for base in names[short] for join in (" ", " v", " version ", "v")
                           for v in {version, name.split("-")[1]}]
    for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(CC_PARTS[p] for p in parts.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            heads = [f"CC {parts}", f"Creative Commons {parts}", f"Creative Commons {full}", f"Creative Commons {full.replace('NonC', 'Non-C').replace('ShareA', 'Share-A').replace('NoD', 'No-D')}"]
            names[f"CC-{parts}-{version}"] = [f"{h} {v}{end}" for h in heads for v in (version,) for end in ("", " License", " International", " International License", " Unported License")]
    for name, known in names.items():
        notices.setdefault(name, []).extend(f"{verb} under {link}{k}" for k in known for verb in VERBS for link in LINKS)
        notices[name].append(f"SPDX-License-Identifier: {name}")
    return notices


TEMPLATES = wordings()
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: One row per band: a window as long as the template with a Jaccard similarity s collides with probability 1 - (1 - s)^16.
BANDS = 16
WORD = re.compile(r"\w+")
MIXERS = np.random.default_rng(11).integers(1, 2**63, BANDS, dtype=np.uint64) | np.uint64(1)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` word hashes from each position on."""
    out = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        out = (out ^ (out >> np.uint64(32))) * MIXERS[0] + words[k:k + len(out)]
    return out


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Per band, the smallest mixed hash of every window of ``width`` shingles."""
    mixed = hashes[None, :] * MIXERS[:, None]
    mixed ^= mixed >> np.uint64(31)
    if mixed.shape[1] <= width:
        return mixed.min(axis=1, keepdims=True)
    return np.lib.stride_tricks.sliding_window_view(mixed, width, axis=1).min(axis=2)


class Catalogue:
    """Wordings by shingle width, so that a text is compared only with those whose shingles it has."""

    def __init__(self, templates: dict[str, str | list[str]]):
        self.wanted: list[tuple[str, np.ndarray]] = []
        self.owners: dict[int, dict[int, list[int]]] = {}
        for name, notices in templates.items():
            for words in dict.fromkeys(tuple(WORD.findall(n.lower())) for n in ([notices] if isinstance(notices, str) else notices)):
                if words:
                    width = min(SHINGLE_WORDS, len(words))
                    hashes = shingles(word_hashes(words), width)
                    for h in set(hashes.tolist()):
                        self.owners.setdefault(width, {}).setdefault(h, []).append(len(self.wanted))
                    self.wanted.append((name, hashes))
        self.known = {width: np.array(sorted(owners), np.uint64) for width, owners in self.owners.items()}

    def present(self, hashes: np.ndarray, width: int, containment: float) -> list[tuple[str, np.ndarray]]:
        """Wordings of which the text has enough shingles, wherever they stand."""
        at = np.minimum(np.searchsorted(self.known[width], hashes), len(self.known[width]) - 1)
        met = set(hashes[self.known[width][at] == hashes].tolist())
        counts = Counter(i for h in met for i in self.owners[width][h])
        return [self.wanted[i] for i, n in counts.items() if n >= containment * len(set(self.wanted[i][1].tolist()))]


def scan(text: str, catalogue: Catalogue, containment: float) -> list[dict]:
    """Notices in ``text`` that have enough of a wording's shingles; of those that overlap, the fullest and longest."""
    places = [m.span() for m in WORD.finditer(text)]
    words, found = word_hashes([text[a:b].lower() for a, b in places]), []
    for width in catalogue.known:
        hashes = shingles(words, width)
        for name, wanted in catalogue.present(hashes, width, containment) if len(hashes) else []:
            keys = window_minima(wanted, len(wanted))
            for at in range(0, len(hashes), 8192):
                block = hashes[at:at + 8192 + len(wanted) - 1]
                hits = np.flatnonzero((window_minima(block, len(wanted)) == keys).any(axis=0))
                for start in hits[hits < 8192]:
                    share = float(np.isin(wanted, block[start:start + len(wanted)]).mean())
                    if share >= containment:
                        first = at + int(start)
                        last = min(first + len(wanted) + width - 2, len(places) - 1)
                        found.append({"license": name, "start": places[first][0], "end": places[last][1], "containment": share})
    out: list[dict] = []
    for f in sorted(found, key=lambda f: (-f["containment"], f["start"] - f["end"], f["start"], f["license"])):
        at = bisect_left(out, f["start"], key=lambda o: o["end"] - 1)
        if at == len(out) or out[at]["start"] >= f["end"]:
            out.insert(at, f)
    return out


def find_licenses(docs: DataFrame, templates: dict[str, str | list[str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, license, start, end, containment)`` per notice found, in code points.

    ``templates`` maps names to one or more wordings and is small enough to go
    with the code. Every notice in a text is returned; null and empty texts have none.
    """
    known = Catalogue(TEMPLATES if templates is None else templates)

    @F.pandas_udf("array<struct<license:string,start:int,end:int,containment:double>>")
    def scanned(column: pd.Series) -> pd.Series:
        return pd.Series([scan(t, known, containment) for t in column])

    return texts(docs).select("doc_id", F.explode(scanned("text")).alias("l")).select("doc_id", "l.*")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return find_licenses(read_documents(spark, data_dir))
