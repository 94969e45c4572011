"""Jobs over the ``documents``, ``labels`` and ``benchmark`` tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import credentials, decontamination, language_model, licences, line_dedup, packing, quality_rules, shards, shingle_join, source_divergence, toxicity, url_reputation, vector_codes
from retailstar.operators.frequent_keys import join_totals
from retailstar.session import checkpoint_dir, ship_package

SHARDS = 40
# Sequence limits: tokens, segments, and tokens that bear loss.
SEQUENCE_LIMITS = (2048, 128, 2048)
END_ID = 1
TOXIC_FROM = 0.3
# Web addresses that are settled by hand.
URL_RULES = (
    url_reputation.Rule("allow", "com", "/"),
    url_reputation.Rule("block", "example.com", "/en/"),
    url_reputation.Rule("allow", "www.example.com", "/en/"),
    url_reputation.Rule("block", "net", "/es/"),
    url_reputation.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, in a session that is ready for the Python steps and written intermediate results."""
    checkpoint_dir(spark)
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict on every document."""
    docs = read_table(spark, data_dir, "documents")
    base = quality_rules.fails(quality_rules.BASE_POLICY)
    return quality_rules.ledger(quality_rules.measure(docs)).select(
        "doc_id", *quality_rules.MEASURES, "failed_rules", base.alias("base_failed"),
        (~quality_rules.fails(quality_rules.DEFAULT_POLICY)).alias("kept"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, by digest of canonical text."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan(docs, licences.digests(spark))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards differ by at most one document."""
    placed = shards.place(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise documents and place their pieces into sequences of at most 2048 tokens.

    The first token of a segment has nothing before it to predict it from, so it bears no loss.
    """
    pieces = packing.token_pieces(docs, packing.vocabulary_file(), SEQUENCE_LIMITS[0], END_ID)
    demands = pieces.withColumns({"segments": F.lit(1), "loss_tokens": F.col("length") - 1})
    return packing.pack(demands, ["length", "segments", "loss_tokens"], SEQUENCE_LIMITS, "length").drop("segments")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document; one document in four is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(_remainder(4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, and how many of each strong kind."""
    found = credentials.scan(read_table(spark, data_dir, "documents"))

    def of(*names: str) -> Column:
        numbers = [i for i, k in enumerate(credentials.KINDS) if k.name in names]
        return F.filter("spans", lambda s: s["kind"].isin(numbers))

    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in credentials.STRONG]
    return found.select("doc_id", *counts, F.sha2(credentials.written(of(*credentials.STRONG)), 256).alias("base_sha256"),
                        credentials.written(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.scan(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, by a model that one document in seven is held out of."""
    return language_model.score(read_table(spark, data_dir, "documents"), _remainder(7) == 2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return shingle_join.near_groups(read_table(spark, data_dir, "documents"), k=3, percent=90).drop("text_key")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to fetch, by rules and by what labelled documents say about their hosts."""
    pages = read_table(spark, data_dir, "pages")
    outcomes = url_reputation.outcomes_by_text(
        pages, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return url_reputation.judge(pages.select("page_id", "url"), outcomes, URL_RULES).drop("url")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as eight bytes, with its error and that of all vectors of its label."""
    vectors = vector_codes.integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    books = vector_codes.learn(vectors)
    coded = vector_codes.encode(vectors, books).checkpoint()
    totals = coded.groupBy("label").agg(F.count(F.lit(1)).alias("vectors"), F.sum("error").alias("label_error"))
    return join_totals(coded, totals, "label", "vectors").select(
        F.col("_id").alias("vec_id"), "code", "error", "label_error",
        F.sha2(F.lit(vector_codes.written(books)), 256).alias("codebooks_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in vocabulary."""
    return source_divergence.divergence(read_table(spark, data_dir, "documents"))
