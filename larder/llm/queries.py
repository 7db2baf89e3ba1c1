"""Corpus jobs of ``(spark, source_dir)``: each operator over its whole table, with production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import language_model
from larder.llm.decontamination import contaminated
from larder.llm.languages import identify
from larder.llm.mixing import draw
from larder.llm.near_duplicates import near_duplicate_groups
from larder.llm.periodic_runs import periodic_runs
from larder.llm.quality_rules import judge
from larder.llm.repeated_bytes import remove_repeated_bytes
from larder.llm.repeated_passages import remove_repeats
from larder.llm.secret_scan import scan
from larder.llm.toxicity import score, train
from larder.llm.vector_codes import compress
from larder.llm.warc import normalise, read_records, with_revisits, write_archives
from larder.session import new_folder


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))


def rated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its text counts and whether the quality rules keep it."""
    return judge(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its toxicity score and worst sentence.

    One document in five, chosen by a checksum of its id, is held out of training.
    """
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                                     "worst_score", "worst_start", "worst_end")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return contaminated(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key-like string in the documents and whether it is a secret."""
    return scan(spark.read.parquet(f"{source_dir}/documents.parquet"))


def mixed_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sample of the documents whose sources, languages and forms have tempered shares."""
    return (draw(spark.read.parquet(f"{source_dir}/documents.parquet"))
            .select("document.doc_id", "source", "lang", "topic", "n_tokens", "probability"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after passages of 20 words or more seen earlier are removed, as a digest."""
    return (remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log probability; one in seven, by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return (language_model.score(spark.read.parquet(f"{source_dir}/documents.parquet"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from web archives that were written, normalised and indexed."""
    raw, tidy = new_folder(spark, "warc-raw"), new_folder(spark, "warc")
    write_archives(with_revisits(spark.read.parquet(f"{source_dir}/pages.parquet")), raw)
    normalise(spark, raw, tidy)
    records = read_records(spark, tidy).select(
        "page_id", F.octet_length("payload").cast("long").alias("own_bytes"), F.sha2("payload", 256).alias("own_digest"),
        "record_type", "refers_to", "payload_digest").checkpoint()
    # A revisit's payload is that of the response it refers to, which may be stored several times.
    held = (records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", "own_bytes", "own_digest")
            .dropDuplicates(["refers_to", "payload_digest"]))
    revisits = records.where("record_type = 'revisit'").drop("own_bytes", "own_digest").join(held, ["refers_to", "payload_digest"])
    return records.where("record_type = 'response'").unionByName(revisits).select(
        "page_id", F.col("own_bytes").alias("payload_bytes"), F.col("own_digest").alias("payload_digest"), "record_type", "refers_to")


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after 50-byte strings that an earlier document holds are removed, as a digest."""
    return (remove_repeated_bytes(spark.read.parquet(f"{source_dir}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs as a digest, the one with most repeats in full, and a digest of its other words.

    Of runs with equally many repeats, the first counts, then that with the shorter period.
    """
    more = lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return (periodic_runs(docs).withColumn("best", F.reduce("runs", none, more))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("kept", 256).alias("collapsed_sha256")))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    folder = new_folder(spark, "vector-codes")
    codes.write.parquet(folder)
    codes = spark.read.parquet(folder)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def identified_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, and the proportions of all its languages.

    One document in four, by a checksum of its id, is held out of training.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return (identify(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"))
