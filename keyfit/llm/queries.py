"""The operators applied to stored tables: functions of (spark, root) with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, embedding_dedup, exact_dedup, fill_middle, language, mixing, quality_rules, repeats, resampling, secret_scan, simhash, token_files, toxicity
from .common import read_rows

# Near-duplicates: words in a shingle and bits that may differ.
SHINGLE_WORDS, MAX_BITS = 4, 4


def _remainder(n: int) -> Column:
    """crc32 of the document's id as text, modulo ``n``: who is held out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    return simhash.near_duplicates(read_rows(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts and the document of each that stays."""
    return exact_dedup.copy_groups(read_rows(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_report(read_rows(spark, root, "documents"))


def _tokenizer(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def multilingual_ranks() -> dict[bytes, int]:
    return bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.encode(read_rows(spark, root, "documents"), multilingual_ranks()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's files, and their checksum as read back."""
    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        files = token_files.write_ids(read_rows(spark, root, "documents"), f.read(), end_id=0)
    return token_files.read_index(files)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of every document; a fifth of the ids is held out of training."""
    docs, labels = read_rows(spark, root, "documents"), read_rows(spark, root, "labels")
    model = toxicity.fit(*toxicity.training_sample(docs, labels.filter(_remainder(5) != 0)))
    return toxicity.score(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the plain ones."""
    found = secret_scan.scan(read_rows(spark, root, "documents"))
    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of the ids is held out of training."""
    docs = read_rows(spark, root, "documents")
    model = language.fit(*language.training_sample(docs.filter(_remainder(3) != 1)))
    return language.identify(docs, model).select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(read_rows(spark, root, "embeddings"), 0.95)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the 200-byte strings that occur twice."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(read_rows(spark, root, "documents"), 200).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def middles_moved(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut and rearranged, with digests of the result and of the text rebuilt from it."""
    moved = fill_middle.fill_in_middle(read_rows(spark, root, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    digest = lambda text, name: F.sha2(text.cast("binary"), 256).alias(name)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output"), "output_sha256"), digest(back, "restored_sha256")
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance for the benchmark's word runs, and the draw of one in twenty."""
    return resampling.draw_report(read_rows(spark, root, "documents"), read_rows(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules of every document, and whether it is kept."""
    return quality_rules.judge(read_rows(spark, root, "documents")).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")
