"""The corpus operators applied to whole tables: each function takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm import bpe, contamination, divergence, embeddings, lines, mixing, personal_data, shards, simhash, toxicity, training_order
from tavola.session import scratch_path

TOXIC_FROM = 0.3


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _fold() -> Column:
    """The quarter that a document belongs to; labels of quarter 2 are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4


def toxicity_of(docs: DataFrame, labels: DataFrame) -> Column:
    """The toxicity of a text, by a classifier that has not seen the held-out quarter's labels."""
    return toxicity.score(toxicity.train(docs, labels, learn_from=_fold() != 2))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs = corpus_table(spark, base, "documents")
    score = toxicity_of(docs, corpus_table(spark, base, "labels"))
    return (docs.select("doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    found = contamination.find_passages(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", contamination.words_hit().cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    found = simhash.near_duplicates(corpus_table(spark, base, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's number of near copies with its label, its group, and whether it is the one to keep."""
    found = embeddings.near_duplicates(corpus_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    vocabulary = bpe.load_vocabulary(spark)
    coded = corpus_table(spark, base, "documents").select("doc_id", bpe.encode(vocabulary).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(bpe.decode(vocabulary).cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one."""
    return lines.drop_repeated_lines(corpus_table(spark, base, "documents")).select("doc_id", "lines_removed", "text")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard, of at most 64 MB of text each."""
    return shards.assign_shards(corpus_table(spark, base, "documents"), max_bytes=64 << 20)


def training_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token sequences with their slots in training order, read from the shard files written here."""
    path = scratch_path(spark, "shards")
    training_order.write_shards(training_order.in_training_order(corpus_table(spark, base, "documents")), path)
    return training_order.read_shards(spark, path)


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the certain spans, and all spans."""
    found = personal_data.find_personal_data(corpus_table(spark, base, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    counts = [F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("certain", "likely"))).alias("spans"))


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return divergence.audit_sources(corpus_table(spark, base, "documents"), min_docs=10, top_terms=10)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix takes that is half as large again as the corpus.

    The sources weigh 3, 1, 2 in turn, by name, and none is repeated more than once.
    """
    docs = corpus_table(spark, base, "documents")
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) % 3
    weights = docs.select("source").distinct().withColumn("weight", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), turn + 1))
    packed = mixing.pack(docs)
    targets = mixing.word_targets(packed, weights, ratio=1.5, most=2.0)
    taken = mixing.mix(packed, targets).groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum("n_words").alias("taken"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    of_source = targets.withColumnRenamed("source", "named")
    return (packed.join(taken, same, "left").join(of_source, F.col("source").eqNullSafe(F.col("named")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
