"""Ready-made text jobs over named tables: (spark, folder) -> DataFrame.

Each job applies one operator to its whole table and derives compact columns
(digests, counts, identifiers) from the operator's full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.llm import (
    chat_format,
    decontamination,
    hard_negatives,
    html_text,
    language_id,
    packing,
    quality,
    secrets,
    simhash,
    token_alignment,
    token_counts,
    url_rules,
    vector_neighbors,
)
from farewatch.sources.tables import read_table

#: Texts scored at least this well are kept.
MIN_QUALITY = 0.3
#: Verdicts given for hosts and paths.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def held_out(key: str, parts: int, part: int):
    """Whether the row is kept from training, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % parts == part


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed for training, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark passage in a document, also lightly edited."""
    return decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, folder, "documents")
    model = secrets.train(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs.select("doc_id", "text"), model).select("doc_id", "secret_spans")
    base = F.filter("secret_spans", lambda s: s["kind"] != secrets.RANDOM)

    def count(kind: str):
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.PATTERNS),
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("secret_spans")).alias("spans"),
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model, learned without the held-out fifth of the labels."""
    return quality.train(docs, labels.where(~held_out("doc_id", 5, 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of them is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document's text; a third of them is never learned from."""
    docs = read_table(spark, folder, "documents")
    out = held_out("doc_id", 3, 1)
    model = language_id.train(docs.where(~out))
    found = language_id.with_language(docs.select("doc_id", "text", out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    found = vector_neighbors.near_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"), "recall")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts, and read turns and learned texts back.

    ``turns`` has conv_id, turn, role and text. Digests are SHA-256 in hex: of role,
    line feed, text, line feed per turn, and of all text under the loss mask.
    """
    chats = chat_format.format_chats(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    said = F.transform(chat_format.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), chat_format.read_text(t["content"]), F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: chat_format.read_text(F.col("formatted").substr(s["start"] + 1, s["end"] - s["start"])))
    read = chats.select("conv_id", "formatted", said.alias("said"), F.array_join(learned, "").alias("learned"))
    return read.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of their groups."""
    found = token_alignment.align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 4,096."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, most_tokens=4096).drop("text")


def vector_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every 50th row, by inner products of components in steps of 1/256.

    Rows with a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    whole = vectors.where(finite).select("vec_id", "label", steps.alias("vector"))
    return hard_negatives.mine_hard_negatives(whole, F.col("vec_id") % 50 == 0)
