"""Find licence texts and notices in documents by the Dice coefficient of word bigrams.

A text's passages are its lines and its paragraphs, which blank lines separate. A passage
and a template are compared as bags of word bigrams after all but letters and digits of
ASCII became spaces. With a least coefficient t, only templates whose number of bigrams
lies between t / (2 - t) and (2 - t) / t times the passage's can match. A match must also
share so many bigrams that it holds one of a few words of the template; texts without any
such word are dropped first. The work is done by Spark's own functions.

Null and empty texts have no passages. A passage that matches several templates goes to
the likeliest, on ties to the one that sorts first. Equal rows give equal results.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: SPDX identifiers with the wording of the licence or of its usual notice.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def template_bigrams(text: str) -> Counter:
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return Counter(f"{a} {b}" for a, b in zip(words, words[1:]))


def needed_words(bags: list[Counter], least: float) -> list[str]:
    """Words of which every match of a template holds at least one.

    The least match shares a known number of bigrams. Once fewer bigrams than that are
    free of the chosen words, no match can do without all of them.
    """
    chosen, used = set(), Counter(x for bag in bags for x in {x for gram in bag for x in gram.split()})
    for bag in bags:
        shortest = math.ceil(bag.total() * least / (2 - least) - 1e-9)
        overlap = math.ceil(least * (shortest + bag.total()) / 2 - 1e-9)
        words = sorted({x for gram in bag for x in gram.split()}, key=lambda x: (x not in chosen, -len(x), used[x], x))
        own = set()
        while sum(n for gram, n in bag.items() if own.isdisjoint(gram.split())) >= overlap:
            own.add(words.pop(0))
        chosen |= own
    return sorted(chosen)


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """(doc_id, passage, license, dice): every passage that matches a template."""
    spark = documents.sparkSession
    bags = [template_bigrams(text) for _, text in templates]
    rows = [(i, name, bag.total(), gram, n) for i, ((name, _), bag) in enumerate(zip(templates, bags)) for gram, n in bag.items()]
    known = spark.createDataFrame(rows, "template int, license string, template_size int, gram string, times int")
    narrow, wide = least / (2 - least), (2 - least) / least

    paragraphs = F.split("text", r"\n[ \t\r]*\n")
    passages = F.array_distinct(F.concat(F.split("text", r"\n"), paragraphs))
    hopeful = documents.where(F.col("text").rlike(f"(?i)(?<![a-z0-9])(?:{'|'.join(needed_words(bags, least))})(?![a-z0-9])"))
    found = hopeful.select("doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode(passages).alias("place", "passage"))
    found = found.withColumn("words", F.split(F.trim(F.regexp_replace(F.lower("passage"), "[^a-z0-9]+", " ")), " "))
    found = found.withColumn("size", F.size("words") - 1)
    sizes = sorted({bag.total() for bag in bags})
    fits = F.lit(False)
    for size in sizes:
        fits = fits | F.col("size").between(size * narrow, size * wide)
    grams = F.zip_with(F.slice("words", 1, F.col("size")), F.slice("words", 2, F.col("size")), lambda a, b: F.concat_ws(" ", a, b))
    every = sorted(set().union(*bags))
    shared = F.filter(grams, lambda x: x.isin(every))
    found = found.where(fits).withColumn("shared", shared).where(F.size("shared") >= F.col("size") * narrow)

    counted = found.select("row", "doc_id", "place", "passage", "size", F.explode("shared").alias("gram")).groupBy("row", "doc_id", "place", "passage", "size", "gram").agg(F.count("*").alias("n"))
    near = F.col("size").between(F.col("template_size") * narrow, F.col("template_size") * wide)
    matched = counted.join(known, "gram").where(near).groupBy("row", "doc_id", "place", "passage", "size", "template", "license", "template_size")
    dice = 2 * F.sum(F.least("n", "times")) / (F.col("size") + F.col("template_size"))
    matched = matched.agg(dice.alias("dice")).where(F.col("dice") >= least)
    first = Window.partitionBy("row", "place").orderBy(F.desc("dice"), "license", "template")
    return matched.withColumn("rank", F.row_number().over(first)).where("rank = 1").select("doc_id", "passage", "license", "dice")
