"""Jobs over a folder of tables: each applies one operator to its whole table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), as Parquet under the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import alignment, bit_slices, decontaminate, fingerprints, jaccard, packing, perplexity, pii, secret_scan, token_files, toxicity, warc
from marketfold.llm.spans import count_of, listed, of_kinds
from marketfold.llm.tokens import tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: the count of each kind, a digest of the spans of ``kinds``, and all spans as text."""
    base = listed(of_kinds(F.col(spans), kinds))
    return found.select("doc_id", *(count_of(F.col(spans), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(base, 256).alias("base_sha256"), listed(F.col(spans)).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, payment cards, phone and account numbers in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return span_report(pii.find_personal_data(docs, out="found"), "found", ("email", "ip", "card", "phone"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens; a checksum stands for the ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as searchable files and read back from them."""
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                                          end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return span_report(secret_scan.find_secrets(docs, out="found").drop("text"), "found", ("assign", "access", "hex"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back; a damaged record fails the job."""
    records = warc.read_archives(warc.write_archives(table(spark, folder, "pages")))
    sound = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat(F.lit("damaged record: "), "problem")))
    return records.select("page_id", "payload_bytes", "payload_digest", F.coalesce(sound.cast("string"), "record_type")
                          .alias("record_type"), "refers_to")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints.edit_report(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    # A bounded draw of the labels, so their texts are found without moving the documents.
    drawn = labels.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id")).limit(toxicity.MAX_TRAINING_ROWS)
    model = toxicity.fit(docs.join(F.broadcast(drawn), "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard.group_similar(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give away a benchmark question, with the question."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of all documents under a model of those labelled as good, and whether to keep them."""
    trusted = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    return perplexity.rate_quality(docs, perplexity.fit_quality(docs, trusted)).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, exactly."""
    vectors = bit_slices.quantised(table(spark, folder, "embeddings"))
    return bit_slices.top_k(bit_slices.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
