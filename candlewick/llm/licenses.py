"""License notices in whole texts by an exact set-similarity join.

A template is a license text or notice. It is found wherever a block of words
contains at least ``threshold`` of its distinct words. Blocks are twice as long
as the templates they are for, up to a power of two, and overlap by half, so
every passage of a template's length lies whole in one of them. The join is
exact and uses the classic filters:

* length: a text, and then a block, must have ``k`` of a template's ``n`` words;
* prefix: words are ordered by how many documents have them, rarest first. A
  block that contains ``k`` of the words must have one of the ``n - k + 1``
  rarest, so only blocks with such a word are looked at;
* position: after a shared word, both sides must still have enough words left.

Short notices differ from each other by a single word. The words that name the
license must therefore stand in the block as they are.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize

SHORTEST_STRIDE = 32
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A license text in lower-case words. A ``phrase`` must be found word for
    word, other templates by the share of their words and all of ``names``,
    each word for word."""

    label: str
    text: str
    phrase: bool = False
    names: tuple[str, ...] = ()

    @property
    def stride(self) -> int:
        return max(SHORTEST_STRIDE, 1 << (len(self.text.split()) - 1).bit_length())


MIT_TEXT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the
rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
and this permission notice shall be included in all copies or substantial portions of the software the software is
provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright
holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise
arising from out of or in connection with the software or the use or other dealings in the software
"""

ISC_TEXT = """
permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies the software is provided
as is and the author disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness in no event shall the author be liable for any special direct indirect or consequential
damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract
negligence or other tortious action arising out of or in connection with the use or performance of this software
"""

# Phrases that name a license, customary notices, and whole license texts.
TEMPLATES = [
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
    Template("mit", "released under the mit license", names=("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mit", MIT_TEXT),
    Template("isc", ISC_TEXT),
    Template("apache-2.0", "licensed under the apache license version 2 0", names=("apache license", "2 0")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", names=("cc by nc",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", names=("public license version 3",)),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", names=("mozilla public license",)),
]


def words(text: Column) -> Column:
    """Words of a text, with A-Z in lower case: runs of digits, letters and all
    characters beyond ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(text, upper, upper.lower()), SEPARATORS), "")


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of every row of ``docs``.

    Returns ``(id, n_words, notices)``; ``notices`` is an array of ``(label,
    phrase, places, containment)`` with the word positions of each phrase
    (null for other templates) and the largest share of a template's words
    that a block contains. It is null where nothing was found, as for a null
    or empty text. Repeated rows stay, an empty table gives an empty result,
    and other columns of ``docs`` are not read.
    """
    templates = TEMPLATES if templates is None else templates
    spark = docs.sparkSession
    split = [t.text.split() for t in templates]
    vocabulary = sorted({w for ws in split for w in ws})

    def least(template: Template, size: int) -> int:
        return size if template.phrase else max(1, ceil(threshold * size))

    def possible(template: Template, parts: list[str]) -> Column:
        own = F.array(*[F.lit(w) for w in sorted(set(parts))])
        return F.size(F.array_intersect(F.col("distinct"), own)) >= least(template, len(set(parts)))

    # What a text shares with the templates' vocabulary is all that is needed of it.
    listed = F.transform(F.col("words"), lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    texts = materialize(
        docs.select(F.col(id_col), words(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
        .select(id_col, F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
                F.filter(listed, lambda x: x["word"].isin(vocabulary)).alias("hits")))

    frequency = {r["word"]: r["n"] for r in
                 texts.select(F.explode(F.array_distinct("hits.word")).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("n")).collect()}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    entries, prefixes = [], []
    for number, (template, parts) in enumerate(zip(templates, split)):
        ranks = sorted({order[w] for w in parts})
        enough = least(template, len(ranks))
        names = [parts] if template.phrase else [name.split() for name in template.names]
        entries.append((number, template.label, template.phrase, template.stride, names, ranks, enough))
        prefixes += [(template.stride, rank, at, number) for at, rank in enumerate(ranks[:len(ranks) - enough + 1])]
    # As many rows as the templates have words.
    entry = F.broadcast(spark.createDataFrame(
        entries, "template int, label string, phrase boolean, stride int, names array<array<string>>, ranks array<int>, "
                 "least int").drop("stride"))
    prefix = F.broadcast(spark.createDataFrame(prefixes, "stride int, word_rank int, at_template int, template int"))
    ranked = F.broadcast(spark.createDataFrame(
        sorted({(t.stride, w, order[w]) for t, ws in zip(templates, split) for w in ws}), "stride int, word string, rank int"))

    likely = texts.withColumn("distinct", F.array_distinct("hits.word")).where(
        F.exists(F.array(*[possible(t, ws) for t, ws in zip(templates, split)]), lambda x: x))
    hits = likely.select("row", F.explode("hits").alias("hit")).select("row", "hit.at", "hit.word").join(ranked, "word")
    block = F.floor(F.col("at") / F.col("stride"))
    blocks = (hits.select("row", "stride", "at", "word", "rank", F.explode(F.array(block, block - 1)).alias("block"))
              .groupBy("row", "stride", "block")
              .agg(F.collect_list(F.struct("at", "word")).alias("hits"), F.array_sort(F.collect_set("rank")).alias("block_ranks")))
    shared = (blocks.select("*", F.posexplode("block_ranks").alias("at_block", "word_rank"))
              .join(prefix, ["stride", "word_rank"]).join(entry, "template")
              .where(F.size("block_ranks") >= F.col("least"))
              .where(F.least(F.size("ranks") - F.col("at_template"), F.size("block_ranks") - F.col("at_block"))
                     >= F.col("least"))
              .withColumn("shared", F.size(F.array_intersect("ranks", "block_ranks")))
              .where("shared >= least")
              # A block meets a template once for each shared prefix word; the first stands for all.
              .where(F.col("word_rank") == F.array_min(F.array_intersect("ranks", "block_ranks"))))

    def stands_at(parts: Column, at: Column) -> Column:
        return F.forall(F.transform(parts, lambda word, i: F.struct((at + i).alias("at"), word.alias("word"))),
                        lambda needed: F.array_contains("hits", needed))

    # A place belongs to the block whose first half it starts in.
    first = F.filter("hits", lambda x: (x["word"] == F.col("names")[0][0])
                     & (F.floor(x["at"] / F.col("stride")) == F.col("block")))
    places = F.when(F.col("phrase"), F.filter(F.transform(first, lambda x: x["at"]), lambda at: stands_at(F.col("names")[0], at)))
    named = F.forall("names", lambda name: F.exists("hits", lambda x: stands_at(name, x["at"])))
    found = (shared.where(F.col("phrase") | named)
             .select("row", "label", "phrase", places.alias("places"), (F.col("shared") / F.size("ranks")).alias("containment"))
             .where(~F.col("phrase") | (F.size("places") > 0))
             .groupBy("row", "label", "phrase")
             .agg(F.flatten(F.collect_list("places")).alias("places"), F.max("containment").alias("containment"))
             .groupBy("row").agg(F.collect_list(F.struct("label", "phrase", "places", "containment")).alias("notices")))
    return texts.join(found, "row", "left").select(id_col, "n_words", "notices")
