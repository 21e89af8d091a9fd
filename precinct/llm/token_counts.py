"""Token counts of whole documents, as a published tokenizer gives them."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import textscan as ts
from precinct.llm.tokenizer_automaton import TokenCounter


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Bytes and tokens of each document.

    Takes ``docs(doc_id, text)``; other columns are ignored. ``definition`` is the
    content of a byte-level byte-pair tokenizer file (``.json``). Special tokens
    written out in a text count as one token each; none are added. Null and empty
    texts have no tokens. Returns ``doc_id``, ``n_bytes`` and ``n_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches):
        cache = ts.process_cache()
        if cache.get("tokenizer") != shared.value:  # keep the states that earlier tasks compiled
            cache["tokenizer"], cache["counter"] = shared.value, TokenCounter(shared.value)
        for batch in batches:
            texts = ts.bytes_column(batch, "text")
            for a, b in ts.blocks(texts):
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array([len(t or b"") for t in texts[a:b]]),
                                       pa.array(cache["counter"].count(*ts.join_texts(texts[a:b])))],
                                      names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long"))


def document_tokens(spark, data_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` is the path of the tokenizer file; by default ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
