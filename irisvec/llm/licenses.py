"""Find known licence texts and notices by the digest of their canonical form.

A document is looked up whole, by paragraph and by line. Each piece is
brought to a canonical form, in which case, punctuation, copyright notices
and equivalent spellings no longer differ, and its digest is joined with
those of the known texts. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import pkgutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.sources.tables import read_table

# Spellings that mean the same in a licence.
SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("copyright owner", "copyright holder"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("honour", "honor"),
    ("fulfil ", "fulfill "),
    ("organisation", "organization"),
    ("non commercial", "noncommercial"),
    ("merchantibility", "merchantability"),
    ("per cent", "percent"),
    ("version 2 0", "version 2"),
    ("version 3 0", "version 3"),
    ("all rights reserved", ""),
    ("https ", "http "),
]

# Lines that name a holder: "copyright" or its sign with a sign, a year or a place for one. Wrapped sentences of a
# licence may begin with "copyright" or "(c)" too and stay.
NOTICE_LINE = (
    r"(?m)^[^\p{L}\p{Nd}\n]*(?:copyright[\s:,-]*(?:\(c\)|©|[<\[{(]*(?:year|yyyy|(?:19|20)\d\d))"
    r"|\(c\)\s*(?:copyright|(?:19|20)\d\d)|©)[^\n]*$"
)
# A notice without a year ("Copyright The Authors") is known by standing alone between blank lines.
NOTICE_PARAGRAPH = r"(\A|\n[^\S\n]*\n)[^\p{L}\p{Nd}\n]*copyright\s[^\n]*(?=\n[^\S\n]*\n|\s*\z)"

WARRANTY_BSD = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

GRANT_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

# Short licence texts, by SPDX identifier; they are found with and without their title.
LICENSE_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "BSD-2-Clause": f"{GRANT_BSD}\n{WARRANTY_BSD}",
    "BSD-3-Clause": f"""{GRANT_BSD}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

{WARRANTY_BSD}""",
}

TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
}

# Long licence texts are files. The GNU texts are the same whether or not later versions are allowed.
LONG_TEXTS = (
    "Apache-2.0",
    "CC0-1.0",
    "GFDL-1.2-only",
    "GFDL-1.3-only",
    "GPL-2.0-only",
    "GPL-3.0-only",
    "LGPL-2.0-only",
    "LGPL-2.1-only",
    "LGPL-3.0-only",
    "MPL-1.1",
    "MPL-2.0",
)
# Advice on how to apply a licence may follow here and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Sentences that place a text under a licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "This work is licensed under the Apache License, Version 2.0.",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 3.",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "This work is licensed under the MIT License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
}


def canonical_lines(text: Column) -> Column:
    """Text in canonical form that keeps its line breaks: lower case, words and single spaces only."""
    t = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOTICE_LINE, "")
    t = F.regexp_replace(t, NOTICE_PARAGRAPH, "$1")
    t = F.regexp_replace(t, r"[^\p{L}\p{Nd}\n]+", " ")
    for spelling, usual in SPELLINGS:
        t = F.replace(t, F.lit(spelling), F.lit(usual))
    return t


def _joined(lines: Column) -> Column:
    """Canonical lines as one line, without outer spaces; spellings that a line break parted are brought together."""
    t = F.regexp_replace(lines, r"\s+", " ")
    for spelling, usual in SPELLINGS:
        if " " in spelling.strip():
            t = F.replace(t, F.lit(spelling), F.lit(usual))
    return F.trim(F.replace(t, F.lit("  "), F.lit(" ")))


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every whole licence, in each form that is in use."""
    found = [(spdx, f"{title}\n\n{text}") for spdx, text in LICENSE_TEXTS.items() for title in ("", *TITLES[spdx])]
    for spdx in LONG_TEXTS:
        text = pkgutil.get_data(__package__, f"license_texts/{spdx}.txt").decode()
        terms, end, _ = text.partition(END_OF_TERMS)
        found += [(spdx, text)] + [(spdx, terms + end)] * bool(end)
    return found


def known_digests(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """license and digest of every known text; ``texts`` adds to the built-in ones."""
    known = full_texts()
    known += [(spdx, text) for more in (NOTICES, texts or {}) for spdx, notices in more.items() for text in notices]
    table = spark.createDataFrame(known, "license string, text string")
    canonical = _joined(canonical_lines(F.col("text")))
    return table.where(canonical != "").select("license", F.sha2(canonical, 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, license, scope (text, paragraph or line) and times for every known text found in ``docs``.

    A piece is reported at its widest scope: a document that is nothing
    but a licence counts as ``text`` only. Null and empty texts hold
    none. Rows that share a doc_id are counted together. ``known`` has as
    many rows as there are known texts, so Spark may send it to all tasks.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    paragraphs = F.transform(F.split("lines", r"\n\s*\n"), _joined)
    single = F.transform(F.split("lines", r"\n"), lambda line: F.trim(line))
    scoped = lambda scope, pieces: F.transform(pieces, lambda p: F.struct(F.lit(scope).alias("scope"), p.alias("piece")))
    whole = _joined(F.col("lines"))
    narrower = lambda pieces, wider: F.filter(pieces, lambda p: (p != "") & ~F.array_contains(wider, p))
    pieces = lines.select("doc_id", whole.alias("whole"), paragraphs.alias("paragraphs"), single.alias("single")).select(
        "doc_id",
        F.explode(
            F.concat(
                scoped("text", F.array("whole")),
                scoped("paragraph", narrower(F.col("paragraphs"), F.array("whole"))),
                scoped("line", narrower(F.col("single"), F.concat("paragraphs", F.array("whole")))),
            )
        ).alias("p"),
    )
    digests = pieces.select("doc_id", "p.scope", F.sha2("p.piece", 256).alias("digest"))
    return digests.join(known, "digest").groupBy("doc_id", "license", "scope").agg(F.count(F.lit(1)).alias("times"))


def find_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every text of ``documents`` among the known licences."""
    return find_licenses(read_table(spark, tables_dir, "documents"), F.broadcast(known_digests(spark)))


# The same lookup of single-line notices, stated for DuckDB; the notices stand in it as plain text.
LICENSE_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, trim(regexp_replace(lower(unnest(string_split(text, chr(10)))), '[^a-z0-9]+', ' ', 'g')) AS line
  FROM documents),
known(license, line) AS (VALUES
  ('Apache-2.0', 'licensed under the apache license version 2 0'),
  ('GPL-3.0-only', 'this work is licensed under the gnu general public license version 3'),
  ('MIT', 'released under the mit license'),
  ('CC-BY-NC-4.0', 'licensed under cc by nc 4 0'))
SELECT doc_id, license, count(*) AS times FROM lines JOIN known USING (line) GROUP BY ALL
"""
