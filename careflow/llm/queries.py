"""Each corpus job over a source folder: (spark, source_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.llm import (bpe, centroids, chat_repair, domain_loss, exact_dedup, line_quality, manifest, mixing, repeated_text,
                          similar_texts, toxicity)
from careflow.llm import license_notices as notices
from careflow.llm import personal_data as personal_data_rules
from careflow.llm.storage import documents, lookup, stored


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, whether the quality rules keep it, and its text without boilerplate."""
    return line_quality.quality_verdicts(documents(spark, source_dir)).drop("row_key")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return exact_dedup.exact_duplicates(documents(spark, source_dir))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes, and the shards that get them."""
    taken = mixing.take_documents(documents(spark, source_dir))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "shards")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that these decode to."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    ids = bpe.encode(docs, "text").withColumnRenamed("text", "ids")
    text = bpe.decode(ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids"), "ids")
    return text.select("doc_id", "n_tokens", "ids_sha256", F.sha2("ids", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The groups of documents that share at least 80 % of their five-word shingles."""
    return similar_texts.similar_documents(documents(spark, source_dir))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = ["email", "ip", "card", "phone"]
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data_rules.personal_data(documents(spark, source_dir)).select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a model of two thirds of the labelled ones."""
    docs = documents(spark, source_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    scores = toxicity.score(docs, toxicity.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def domain_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much closer each document is to those labelled as good than to the whole corpus."""
    good = (spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1")
            .select(F.col("doc_id").alias("_good")).distinct())
    docs = documents(spark, source_dir).select("doc_id", "text")
    marked = docs.join(lookup(good), docs.doc_id == F.col("_good"), "left")
    return domain_loss.loss_differences(marked, F.col("_good").isNotNull())


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every turn with a legal role, rendered for chat training."""
    return chat_repair.repaired_turns(spark.read.parquet(f"{source_dir}/conversations.parquet"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier text of at least 100 bytes, and a digest of the rest."""
    rows = repeated_text.without_repeats(documents(spark, source_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's digest, its proof against the root of the whole table, and whether a copy of it passes.

    For the copies, a fifth of the documents have their capital letters changed to small ones.
    """
    docs = documents(spark, source_dir).select("doc_id", "source", "lang", "n_chars", "text")
    columns = ["doc_id", "source", "lang", "n_chars"]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = manifest.row_digest(*map(F.col, columns), F.col("text"))
    copy = F.when(changed, manifest.row_digest(*map(F.col, columns), F.translate("text", upper, upper.lower()))).otherwise(leaf)
    rows = manifest.manifest(docs, leaf, group=F.col("source"), key=F.col("doc_id"),
                             row=F.struct("doc_id", copy.alias("copy")))
    checked = rows.select("row.doc_id", "leaf", "subroot", "root", manifest.proof(F.col("path")).alias("proof_sha256"),
                          manifest.folded(F.col("row.copy"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document: where three common ones stand word for word, and all licences found."""
    exact = F.filter("spans", lambda s: (s["edits"] == 0) & s["phrase"].isin(
        "under the mit license", "apache license version 2", "cc by nc"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    words = F.transform(exact, lambda s: s["first_word"])
    closeness = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["phrase"]))
    return notices.license_notices(documents(spark, source_dir)).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 finite components, with the spread of its cluster and of all."""
    whole = lambda x: F.floor(x.cast("double") * 64).cast("long")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (spark.read.parquet(f"{source_dir}/embeddings.parquet")
               .where((F.size("embedding") == 64) & F.forall("embedding", finite))
               .select(F.col("vec_id").alias("id"), F.transform("embedding", whole).alias("vector")))
    start = centroids.first_vectors(vectors, 16, F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256))
    found, final = centroids.clusters(vectors, start)
    found = stored(found, "vector-clusters")
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(final)], "cluster int, centroid string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))).alias("inertia"),
        F.sha2("centroid", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
