"""Licences of files, from sparse TF-IDF cosines to notice templates and from the directories above.

A file states a licence itself if any stretch of its words, about as long as a
template, is close enough to that template. What stands around a notice, such as
names, years or the rest of a licence text, so takes nothing from its cosine.
Files without a notice inherit from the nearest directory above them that has a
licence file: every file joins its ancestor directories by path, and the
longest match wins. Where files have no telling names, those that are nothing
but a licence text can speak for their directories instead.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import text_rows, written

#: Tasks that may share the files of one directory.
SHARES = 32
#: Holds only where no licence is stated: many licensed files reserve all rights in their copyright line.
RESERVED = "Proprietary"
#: SPDX identifiers with the notices that people put in headers, and how their full texts open.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (RESERVED, "All rights reserved. Unauthorized copying or distribution is prohibited."),
    (RESERVED, "All rights reserved."),
)
#: Names of files that speak for their whole directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense|notice)([.-][^/]*)?$"
_WORD = re.compile(r"[a-z0-9]+(?:[.][0-9]+)?")
#: Lines that stand around a licence text without being part of it.
_COPYRIGHT = re.compile(r"(?im)^[^\w\n(©]*(?:(?:copyright )?(?:\(c\)|©|copyright [0-9]{4}).{0,200}|all rights reserved[^\w\n]*)$")
#: How full licence texts open and end, in words. Long ones never stand in file headers, so that their titles tell enough.
_FULL_TEXTS = tuple(
    (re.compile(opening), ending)
    for opening, ending in (
        (r"apache license version 2\.0 january 2004\b", ""),
        (r"gnu (?:lesser |affero |library )?general public license version [0-9.]+ (?:[0-9]+ )?(?:february|june|november) [0-9]{4}\b", ""),
        (r"mozilla public license version [0-9.]+ 1(?:\.0)? definitions\b", ""),
        (r"(?:creative commons legal code )?cc0 1\.0 universal (?:creative commons|statement of purpose)\b", ""),
        (r"(?:the )?(?:mit license )?(?:mit )?permission is hereby granted free of charge\b", "dealings in the software"),
        (r"(?:the )?(?:(?:new )?bsd (?:[23] clause )?license )?redistribution and use in source and binary forms\b", "possibility of such damage"),
        (r"licensed under the apache license\b", "limitations under the license"),
        (r"this is free and unencumbered software\b", "unlicense org"),
    )
)
_TEMPLATE_WORDS = frozenset(w for _, t in TEMPLATES for w in _WORD.findall(t.lower()))


#: Templates of fewer words have to occur as they are: "some rights reserved" says something else.
_LOOSE = 5
#: Without its name, a notice of one licence is close to those of others.
_NAMES = frozenset("apache mit lesser library affero mozilla bsd cc creative".split())


class Notices:
    """Templates as TF-IDF vectors of length one."""

    def __init__(self, often: dict[str, int], files: int, least: float):
        self.rarity = {w: np.log((1 + files) / (1 + often.get(w, 0))) + 1 for w in _TEMPLATE_WORDS}
        self.unknown = np.log(1 + files) + 1
        self.vectors: list[dict[str, float]] = []
        self.by_word: dict[str, list[tuple[int, float]]] = {}
        self.least, self.sizes = [], []
        for i, (_, text) in enumerate(TEMPLATES):
            words = _WORD.findall(text.lower())
            weights = {w: n * self.rarity[w] for w, n in Counter(words).items()}
            norm = np.sqrt(sum(x * x for x in weights.values()))
            self.vectors.append({w: x / norm for w, x in weights.items()})
            for w, x in self.vectors[-1].items():
                self.by_word.setdefault(w, []).append((i, x * x))
            self.least.append(least if len(words) >= _LOOSE else 1 - 1e-9)
            self.sizes.append(range(int(np.ceil(self.least[-1] * len(words))), len(words) + 1))
        self.longest = max(size[-1] for size in self.sizes)

    def best(self, text: str) -> tuple[str | None, float | None]:
        """(licence, cosine) of the template nearest to any stretch of the text; the first in the list among ties."""
        words = _WORD.findall(text.lower())
        reach = np.zeros(len(TEMPLATES))  # no stretch has a larger squared cosine
        present = self.by_word.keys() & set(words)
        for w in present:
            for i, square in self.by_word[w]:
                reach[i] += square
        near = [i for i, r in enumerate(reach) if r >= self.least[i] ** 2 - 1e-9 and _NAMES & self.vectors[i].keys() <= present]
        if not near:
            return None, None
        code: dict[str, int] = {}
        ids = np.array([code.setdefault(w, len(code)) for w in words])
        rarity = np.array([self.rarity.get(w, self.unknown) for w in code])
        shared = {i: np.r_[0, np.cumsum((rarity * [self.vectors[i].get(w, 0.0) for w in code])[ids])] for i in near}
        squares, cosines = (rarity**2)[ids], dict.fromkeys(near, 0.0)
        norms, repeats = np.zeros(len(ids) + 1), np.zeros(len(ids))
        for n in range(1, min(len(ids), max(self.sizes[i][-1] for i in near)) + 1):
            # Stretches of n words from those of n - 1: a word that occurs c times before adds (c + 1)^2 - c^2 squares.
            if n > 1:
                repeats[n - 1 :] += ids[n - 1 :] == ids[: 1 - n]
            norms = norms[:-1] + squares[n - 1 :] * (2 * repeats[n - 1 :] + 1)
            for i in near:
                if n in self.sizes[i]:
                    cosines[i] = max(cosines[i], float(((shared[i][n:] - shared[i][:-n]) / np.sqrt(norms)).max()))
        found = [i for i in near if cosines[i] >= self.least[i]]
        if not found:
            return None, None
        i = max(found, key=lambda i: (TEMPLATES[i][0] != RESERVED, round(cosines[i], 9), -i))
        return TEMPLATES[i][0], min(1.0, round(cosines[i], 9))

    def nothing_else(self, text: str, licence: str | None) -> bool:
        """Whether a text that states ``licence`` is its full text or a notice of it, with copyright lines at most."""
        if licence in (None, RESERVED):  # who reserves all rights has no licence to pass on
            return False
        words = _WORD.findall(_COPYRIGHT.sub("", text).lower())
        if len(words) <= self.longest:
            near = {w: n * self.rarity.get(w, self.unknown) for w, n in Counter(words).items()}
            norm = np.sqrt(sum(x * x for x in near.values()))
            for (name, _), vector, least, size in zip(TEMPLATES, self.vectors, self.least, self.sizes):
                if name == licence and len(words) in size and sum(x * vector.get(w, 0.0) for w, x in near.items()) >= least * norm:
                    return True
        content = " ".join(words)
        return any(opening.match(content) and content.endswith(ending) for opening, ending in _FULL_TEXTS)


def licences(files: DataFrame, path: str = "path", text: str = "text", least: float = 0.8, by_text: bool = False) -> DataFrame:
    """(path, licence, cosine, origin) for each row of ``files``.

    ``licence`` is the SPDX identifier of the template nearest to any stretch of
    the text, if the cosine reaches ``least``. A file without one takes that of
    the licence file in the nearest directory at or above its own (among several
    there, the closest match, then the first name). ``origin`` is the path that
    states it; all three are null where none does. With ``by_text`` a file that
    is nothing but a licence text is a licence file too, whatever its name, and a
    directory whose licence files disagree passes nothing on. Document frequencies come
    from all files. Null and empty texts state nothing. Rows with
    a null path keep their own notice and inherit nothing. Repeated rows stay. An
    empty table gives an empty result; other columns are ignored.
    """

    files = files.select(F.col(path).cast("string").alias("path"), text)

    def count(batches):
        seen, rows = Counter(), 0
        for _, texts in text_rows(batches):
            rows += len(texts)
            for content in texts:
                seen.update(_TEMPLATE_WORDS.intersection(_WORD.findall(content.lower())))
        yield pa.RecordBatch.from_pydict({"word": ["", *seen], "files": [rows, *seen.values()]}, schema=_COUNTS)

    counted = files.mapInArrow(count, "word string, files bigint").groupBy("word").agg(F.sum("files"))
    often = dict(map(tuple, counted.collect()))  # a row for each template word at most
    notices = Notices(often, often.pop("", 0), least)

    def match(batches):
        for paths, texts in text_rows(batches):
            best = [notices.best(content) for content in texts]
            rows = {"path": paths, "licence": [b[0] for b in best], "cosine": [b[1] for b in best]}
            rows["alone"] = [by_text and notices.nothing_else(content, b[0]) for content, b in zip(texts, best)]
            yield pa.RecordBatch.from_pydict(rows, schema=_STATED)

    stated = written(files.mapInArrow(match, "path string, licence string, cosine double, alone boolean"), "stated-licences")
    stated = stated.withColumn("directory", F.regexp_replace("path", "(^|/)[^/]*$", ""))
    nearest = F.min_by(F.struct("licence", "cosine", F.col("path").alias("origin")), F.struct(-F.col("cosine"), "path"))
    if by_text:
        nearest = F.when(F.min("licence") == F.max("licence"), nearest)
    speaks = (F.col("path").rlike(LICENCE_FILE) | F.col("alone")) & F.col("licence").isNotNull()
    tops = stated.where(speaks).groupBy(F.col("directory").alias("top")).agg(nearest.alias("above"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    directories = stated.where("licence is null and path is not null").select("directory").distinct()
    inherited = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("top"))
        .join(tops, "top")
        .groupBy("directory")
        .agg(F.max_by("above", F.length("top")).alias("above"))
    )
    # Only files without a notice look above, and those of one directory do so in many tasks.
    inherited = inherited.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    looks = F.col("licence").isNull() & F.col("path").isNotNull()
    open_files = stated.where(looks).select("path", "directory", F.pmod(F.xxhash64("path"), F.lit(SHARES)).cast("int").alias("share"))
    own = F.when(F.col("licence").isNotNull(), F.struct("licence", "cosine", F.col("path").alias("origin"))).alias("l")
    result = stated.where(~looks).select("path", own)
    result = result.unionAll(open_files.join(inherited, ["directory", "share"], "left").select("path", F.col("above").alias("l")))
    return result.select(F.col("path").alias(path), "l.licence", "l.cosine", "l.origin")


_COUNTS = pa.schema([("word", pa.string()), ("files", pa.int64())])
_STATED = pa.schema([("path", pa.string()), ("licence", pa.string()), ("cosine", pa.float64()), ("alone", pa.bool_())])
