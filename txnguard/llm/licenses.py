"""Licences of files: TF-IDF cosine of their passages to known notices, then inheritance from directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions:"
)
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:"
)
_BSD_CONDITIONS = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
#: By SPDX identifier: a pattern that tells the licence and its version from others of like wording, and its usual notices.
#: Patterns see lower-case words with one blank between them.
NOTICES = {
    "MIT": (r"\bmit licen[sc]e\b|licen[sc]e (identifier )?mit\b|permission is hereby granted free of charge", (
        "Released under the MIT License.", "SPDX-License-Identifier: MIT", _MIT,
    )),
    "Apache-2.0": (r"\bapache (licen[sc]e )?(v|version )?2\b", (
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", _APACHE,
    )),
    "MPL-2.0": (r"\b(mozilla public licen[sc]e|mpl) ?(v ?|version )?2\b", (
        "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    )),
    "BSD-2-Clause": (r"\b(2|two) clause\b|^(?!.*neither the names? of).*redistribution and use in source and binary forms", (
        "Released under the 2-Clause BSD License.", "SPDX-License-Identifier: BSD-2-Clause", _BSD, _BSD + _BSD_CONDITIONS,
    )),
    "BSD-3-Clause": (r"\b(3|three) clause\b|redistribution and use in source and binary forms.*neither the names? of", (
        "Released under the 3-Clause BSD License.", "SPDX-License-Identifier: BSD-3-Clause", _BSD + _BSD_CONDITIONS + _NO_ENDORSEMENT,
    )),
    "CC-BY-4.0": (r"\b(cc by|creative commons attribution) 4\b", (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    )),
    "CC-BY-NC-4.0": (r"\b(cc by nc|creative commons attribution non ?commercial) 4\b", (
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    )),
    "CC0-1.0": (r"\bcc0\b", ("Released under CC0 1.0 Universal.",)),
}


def _gnu_notices(short: str, name: str, version: str, date: str) -> tuple[str, tuple[str, ...]]:
    """Pattern and notices of one of the GNU licences, which differ by name and version alone."""
    number = version.removesuffix(".0")
    words = number.replace(".", " ")
    title = f"GNU {name} Public License"
    mark = rf"^(?=.*\bgnu {name.lower()} public licen[sc]e\b)(?=.*\bv(ersion )?{words}\b)|\b{short.lower()} ?v?{words}\b"
    return mark, (
        f"Licensed under the {title}, version {number}.",
        f"This work is licensed under the {title}, version {number}.",
        f"SPDX-License-Identifier: {short}-{version}-or-later",
        f"{title} Version {number}, {date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
        f"the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
    )


NOTICES |= {
    "GPL-2.0": _gnu_notices("GPL", "General", "2.0", "June 1991"),
    "GPL-3.0": _gnu_notices("GPL", "General", "3.0", "29 June 2007"),
    "LGPL-2.1": _gnu_notices("LGPL", "Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu_notices("LGPL", "Lesser General", "3.0", "29 June 2007"),
    "AGPL-3.0": _gnu_notices("AGPL", "Affero General", "3.0", "19 November 2007"),
}
#: A passage without any of these words names no licence.
SIGNAL = r"(?i)licen[sc]e|permission\W+is|redistribut|creative\W+commons|\bcc0\b|\bcc by"
#: File names that speak for their directory and all below it.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"


def _words(text: Column) -> Column:
    """Lower-case words with one blank between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _passages(text: Column) -> Column:
    """Each line of a text, and each paragraph; lines that hold only comment marks part paragraphs."""
    bare = F.regexp_replace(text, r"(?m)^[ \t#*/;%!<>-]++", "")
    return F.array_distinct(F.concat(F.split(bare, r"[\r\n]+"), F.split(bare, r"(?:\r?\n){2,}|\r{2,}")))


def _terms(passages: DataFrame, key: list[str], words: str) -> DataFrame:
    return passages.select(*key, F.explode(F.split(words, " ")).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", least_cosine: float = 0.6) -> DataFrame:
    """Licence of every file, its own or that of the nearest directory above.

    Returns one row per distinct path: the path, ``license``, ``cosine`` of the best passage
    (null if inherited) and ``inherited_from`` (a licence file's directory, null if own).

    Every line and every paragraph that may speak of a licence is compared with the notices of
    all licences; term weights come from all such passages. Licences whose notices differ by
    a version or a clause are told apart by that. A file's licence is that of its best passage,
    if its cosine reaches ``least_cosine``. Licence files pass theirs down; the nearest
    ancestor with one wins, and within a directory the best passage.

    A null text has no licence of its own. Rows with a null path are left out; rows that
    repeat a path are one file.
    """
    spark = files.sparkSession
    paths = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    speaking = paths.where(F.col("text").rlike(SIGNAL)).select(
        "path", F.col("text").rlike(r"(?i)neither\W+the\W+names?\W+of").alias("no_endorsement"), F.explode(_passages(F.col("text"))).alias("passage")
    )
    told = speaking.where(F.col("passage").rlike(SIGNAL)).withColumn("words", _words(F.col("passage")))
    told = told.where(F.col("words").rlike("|".join(f"(?:{mark})" for mark, _ in NOTICES.values())))
    told = told.select("path", "no_endorsement", "words", F.sha2("words", 256).alias("passage")).checkpoint()
    # Equal passages are compared once, however many files hold them.
    texts = told.groupBy("passage").agg(F.first("words").alias("words"))
    terms = _terms(texts, ["passage"], "words").checkpoint()
    n_passages = terms.select("passage").distinct().count()
    notices = spark.createDataFrame(
        [(k, mark, i, t) for k, (mark, many) in NOTICES.items() for i, t in enumerate(many)], "license string, mark string, form int, notice string"
    )
    wanted = _terms(notices.withColumn("words", _words(F.col("notice"))), ["license", "form"], "words")
    idf = F.log((F.lit(n_passages) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    seen = terms.groupBy("term").agg(F.count("*").alias("df"))
    weighed = terms.join(seen, "term").select("passage", "term", (F.col("tf") * idf).alias("weight"))
    aimed = wanted.join(seen, "term", "left").select("license", "form", "term", (F.col("tf") * idf).alias("aim"))
    aim_norms = aimed.groupBy("license", "form").agg(F.sqrt(F.sum(F.col("aim") ** 2)).alias("aim_norm"))
    norms = weighed.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = weighed.join(F.broadcast(aimed), "term").groupBy("passage", "license", "form").agg(F.sum(F.col("weight") * F.col("aim")).alias("dot"))
    likeness = F.col("dot") / F.col("norm") / F.col("aim_norm")
    close = dots.join(F.broadcast(aim_norms), ["license", "form"]).join(norms, "passage").withColumn("cosine", likeness)
    best = F.max(F.struct("cosine", "license")).alias("best")
    close = close.where(F.col("cosine") >= least_cosine).groupBy("passage", "license").agg(F.max("cosine").alias("cosine"))
    marks = notices.select("license", "mark").distinct()
    named = close.join(texts, "passage").join(F.broadcast(marks), "license").where(F.regexp_like("words", F.col("mark")))
    named = named.groupBy("passage").agg(best)
    # The clause that parts the two BSD licences may stand in a paragraph of its own.
    stricter = F.when(F.col("no_endorsement") & (F.col("best.license") == "BSD-2-Clause"), "BSD-3-Clause").otherwise(F.col("best.license"))
    own = told.join(named, "passage").select("path", F.col("best.cosine").alias("cosine"), stricter.alias("license"))
    own = own.groupBy("path").agg(best).checkpoint()

    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    passed_down = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(F.max("best").alias("from"))
    lacking = paths.select("path").distinct().join(own, "path", "left_anti")
    parts = F.split(directory, "/")
    above = lacking.select("path", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = F.max(F.struct(F.length("above").alias("depth"), "above", F.col("from.license").alias("license"))).alias("near")
    inherited = above.join(passed_down, "above").groupBy("path").agg(nearest)
    return (
        own.select("path", "best.license", "best.cosine", F.lit(None).cast("string").alias("inherited_from"))
        .union(lacking.join(inherited, "path", "left").select("path", "near.license", F.lit(None).cast("double"), "near.above"))
        .withColumnRenamed("path", path_col)
    )
