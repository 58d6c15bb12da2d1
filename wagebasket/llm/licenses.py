"""Detect licence notices by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to an index of template n-grams. Each match
votes for a diagonal: its position in the document minus its position in the template. Insertions
and deletions shift the diagonal slightly, so votes are summed across neighbouring diagonals.
Candidates with enough votes are verified against the template by word-level edit distance.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.llm.texts import sanitize_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Verification encodes each template word as one of 255 characters.
MAX_TEMPLATE_WORDS = 255
# Together with MAX_TEMPLATE_WORDS, this bounds the size of the broadcast index.
MAX_TEMPLATES = 2_000


class LicenseTemplate(NamedTuple):
    """A notice to match. ``tolerance`` is the allowed word edits as a fraction of its length."""

    label: str
    text: str
    tolerance: float = 0.0


# Phrases that identify a licence family anywhere in a document.
FAMILY_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# Names of common licences, and the opening words of their standard notices.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        0.2,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.2,
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.2,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.2,
    ),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.2,
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
        0.2,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.2,
    ),
)

_DOCUMENT_COLUMNS = ["id", "text_hash", "n_words"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = FAMILY_PHRASES + NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_words`` and the ``spans`` matching a template.

    Spans are sorted ``(start, end, label, similarity)`` structs with zero-based word offsets and an
    exclusive end. Similarity is 1 minus the edits per template word. Texts are split on
    non-alphanumeric ASCII characters, with A-Z lowercased. Every occurrence of a zero-tolerance
    template is reported. For other templates, only the candidate with the most votes among its
    neighbours is verified, with ties broken by earliest position.

    Null and empty texts have no words or spans. Null ids are treated like any other id. Rows are
    deduplicated by id and text, empty input returns no rows, and other columns are ignored.
    Texts are scanned once without truncation; only the words around a match are shuffled.

    Raises:
        ValueError: If there are no templates or too many, or a template is empty or too long.
            Split a long licence into several templates.
    """
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.translate(_LOWER)))
        for template in templates
    ]
    if not 0 < len(lengths) <= MAX_TEMPLATES:
        raise ValueError(f"give 1 to {MAX_TEMPLATES} templates")
    if not 0 < min(lengths) <= max(lengths) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"a template needs 1 to {MAX_TEMPLATE_WORDS} words")
    widths = sorted({min(length, NGRAM_SIZE) for length in lengths})
    template_df = _build_template_df(docs.sparkSession, templates)

    text = sanitize_text(text_column)
    tokenized_docs = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        _words(text).alias("words"),
    )
    diagonals = _count_diagonal_votes(tokenized_docs, template_df, widths).repartition(
        *_DOCUMENT_COLUMNS
    )
    candidates = _merge_nearby_diagonals(diagonals).join(
        F.broadcast(template_df), ["template", "slack"], "left"
    )
    spans = F.array_sort(F.collect_set(_verify_span()))
    doc_spans = candidates.groupBy(*_DOCUMENT_COLUMNS).agg(spans.alias("spans"))
    return doc_spans.select(F.col("id").alias(id_column), "n_words", "spans")


def _words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of each template's index, label, words and maximum edits (``slack``)."""
    entries = [
        F.struct(F.lit(label), F.lit(text), F.lit(float(tolerance)))
        for label, text, tolerance in templates
    ]
    df = spark.range(1, numPartitions=1).select(F.posexplode(F.array(*entries)))
    words = _words(F.col("col.col2"))
    return df.select(
        F.col("pos").alias("template"),
        F.col("col.col1").alias("label"),
        words.alias("words"),
        F.floor(F.size(words) * F.col("col.col3") + 1e-9).cast("int").alias("slack"),
    )


def _grams(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one n-gram hash (``gram``) per position (``place``) and ``width``.

    A text with no words still gets position 0. An n-gram that would run past the end is null.
    """
    position = F.col("place")
    n_words = F.size("words")

    def hash_ngram(width: int) -> Column:
        ngram_hash = F.xxhash64(
            *(F.get("words", position + offset) for offset in range(width))
        )
        return F.when(position + width <= n_words, ngram_hash)

    positions = F.explode(F.sequence(F.lit(0), F.greatest(n_words - 1, F.lit(0))))
    hashes_by_width = [
        F.when(F.col("width") == width, hash_ngram(width)) for width in widths
    ]
    return (
        df.withColumn("place", positions)
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("gram", F.coalesce(*hashes_by_width))
    )


def _count_diagonal_votes(
    tokenized_docs: DataFrame, template_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count votes per document, template and diagonal, keeping the surrounding words as context.

    The row for each document's first word is kept even if unmatched, to avoid a second scan.
    """
    is_template_width = F.col("width") == F.least(F.size("words"), F.lit(NGRAM_SIZE))
    ngram_index = (
        _grams(template_df, widths)
        .filter(is_template_width & F.col("gram").isNotNull())
        .withColumns({"offset": F.col("place"), "length": F.size("words")})
        .select("gram", "template", "offset", "length", "slack")
    )
    matches = _grams(tokenized_docs, widths).join(
        F.broadcast(ngram_index), "gram", "left"
    )
    matches = matches.filter(F.col("template").isNotNull() | (F.col("place") == 0))

    diagonal = F.col("place") - F.col("offset")
    context_start = F.greatest(diagonal - F.col("slack"), F.lit(0))
    context_words = F.slice(
        "words", context_start + 1, F.col("length") + 2 * F.col("slack")
    )
    group_keys = {
        "n_words": F.size("words").cast("long"),
        "diagonal": diagonal,
        "around_start": context_start,
        "around": F.array_join(context_words, " "),
    }
    diagonals = matches.withColumns(group_keys).groupBy(
        "id", "text_hash", "template", "slack", *group_keys
    )
    return diagonals.agg(
        F.count("*").alias("votes"),
        F.min("offset").alias("low"),
        F.max("offset").alias("high"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Keep each window's top-ranked diagonal, with the summed votes and start and end diagonals."""
    # Scale so that diagonals at most ``slack`` apart fall within a window range of 1.
    scaled_diagonal = F.col("diagonal") / (F.col("slack") + 0.5)
    window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    pooled = diagonals.withColumns(
        {
            "pooled": F.sum("votes").over(window),
            "opening": F.min(F.struct("low", "diagonal")).over(window)["diagonal"],
            "closing": F.max(F.struct("high", "diagonal")).over(window)["diagonal"],
        }
    )
    rank_key = F.struct("pooled", "votes", (-F.col("diagonal")).alias("earliness"))
    return pooled.withColumn("peak", rank_key == F.max(rank_key).over(window)).filter(
        "peak"
    )


def _verify_span() -> Column:
    """Return the candidate's span if it is within the allowed edit distance, otherwise null."""
    template_length = F.size("words")
    max_edits = F.col("slack")
    start = F.greatest("opening", F.lit(0))
    end = F.least(F.col("closing") + template_length, F.col("n_words").cast("int"))
    candidate_words = F.slice(
        F.split("around", " "),
        start - F.col("around_start") + 1,
        F.greatest(end - start, F.lit(0)),
    )

    def encode_as_chars(words: Column) -> Column:
        return F.array_join(
            F.transform(words, lambda x: F.char(F.array_position("words", x))), ""
        )

    edits = F.levenshtein(
        encode_as_chars(candidate_words), encode_as_chars(F.col("words"))
    )
    # A single edit invalidates at most ``width`` n-grams.
    width = F.least(template_length, F.lit(NGRAM_SIZE))
    has_enough_votes = (
        F.col("pooled") >= template_length - width + 1 - width * max_edits
    )
    span = F.struct(
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
        "label",
        (1 - edits / template_length).alias("similarity"),
    )
    return F.when(
        F.col("template").isNotNull() & has_enough_votes & (edits <= max_edits), span
    )
