"""The operators applied to the tables of a data folder, one function of ``(spark, data_dir)`` each.

``documents`` holds ``doc_id``, ``text``, ``lang``, ``source``; ``labels`` says which of them are of good
quality; ``benchmark`` holds the texts to keep out of training data, and ``conversations`` chat turns.
Where a job returns hashes of texts or ids, they stand for the operator's own output in a small result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import centroids, conversations, decontaminate, domain_score, language, line_dedup, phrases, pieces, quality, sequences, simhash, token_counts, toxicity
from reelrank.llm.parts import read_vocabulary
from reelrank.llm.texts import free_name, scratch_path, stored

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHINGLE_WORDS = 4
MAX_BITS = 4
COMMON_LINE_DOCS = 10
#: Documents with this probability of being toxic count as toxic.
TOXIC_SCORE = 0.3
DIMENSIONS = 64
CLUSTERS = 40
CLUSTER_ROUNDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of near duplicates of every document."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is ``held_out``."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_column("text", profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat logs as training texts, without snapshots of longer logs."""
    return conversations.render_conversations(_table(spark, data_dir, "conversations"))


def _quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    return quality.train(docs, _table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted features, probability of good quality and verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    verdict = quality.verdict_column("text", _quality_model(spark, docs, data_dir))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after the table's documents were committed as one batch."""
    rollup = token_counts.TokenRollup(spark, scratch_path(spark, "token-totals"))
    rollup.commit("documents", came=token_counts.group_totals(_table(spark, data_dir, "documents"), read_vocabulary(BPE_VOCABULARY), BPE_VOCABULARY))
    return rollup.totals()


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the whole corpus."""
    docs = _table(spark, data_dir, "documents")
    # Labels grow with the documents, so the plan is the one for large tables at every size.
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True)).hint("merge")
    counts = domain_score.learn(docs.select("doc_id", "text").join(good, "doc_id", "left"), F.col("good"))
    return domain_score.score(docs.select("doc_id", "text"), counts).select("doc_id", "scored.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document shares with benchmark items, and which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_shared_passages(docs, _table(spark, data_dir, "benchmark"), "c")
    return found.select("doc_id", "c.n_words", "c.n_hit", F.size("c.item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("c.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("c.n_hit") > 0).alias("contaminated"), F.col("c.passages").alias("passages"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores its text."""
    model = read_vocabulary(PIECE_MODEL)
    found = pieces.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return found.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces",
                        (pieces.decode_column("pieces", model) == F.coalesce("text", F.lit(""))).alias("restored"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids as equal-length sequences and return, from the files, where each document lies and a checksum of its ids."""
    folder = scratch_path(spark, "sequences")
    index = sequences.write_sequences(_table(spark, data_dir, "documents"), folder, read_vocabulary(BPE_VOCABULARY))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for own, place, n in zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))):
                if own != name:
                    name, file = own, sequences.SequenceFile(folder, own)
                crc = 0
                for ids in file.ids(place, n):
                    crc = zlib.crc32(ids.astype("<u4"), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(checked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _without_common_lines(docs: DataFrame, result: str) -> DataFrame:
    counts = stored(line_dedup.line_counts(docs), "line-counts")
    filters = line_dedup.build_filters(counts, COMMON_LINE_DOCS)
    return line_dedup.without_common_lines(docs, counts, filters, COMMON_LINE_DOCS, result=result)


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because ten or more documents have them, and a hash of what stays."""
    cleaned = _without_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), "cleaned")
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped",
                          F.sha2(F.col("cleaned.text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS, rounds: int = CLUSTER_ROUNDS) -> DataFrame:
    """Cluster of every whole embedding, its squared distance there, and a hash of the centroid.

    Components are taken in steps of 1/256.  The first centroids are the ``k``
    vectors with the smallest hashes of their ids.
    """
    x = F.col("embedding")
    whole = (F.size(x) == DIMENSIONS) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(whole).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found, centres = centroids.cluster_vectors(vectors, lambda v: v.orderBy(by_hash.asc_nulls_last(), "vector").limit(k), rounds)
    hashes = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centres)]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    of_cluster = sums.crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia"))).join(
        spark.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster")
    # One row a centroid.
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from three quarters of the labelled ones; the rest is ``held_out``."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return _filtered(docs, quality.verdict_column("text", _quality_model(spark, docs, data_dir)), "kept")


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that ten or more of them have; ``n_chars`` follows the text where the table has it."""
    result = free_name(docs, "cleaned")
    text = F.col(result)["text"]
    columns = [text.alias(c) if c == "text" else F.length(text).cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
               else F.col(f"`{c}`") for c in docs.columns]
    return _without_common_lines(docs, result).select(columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    return decontaminate.remove_contaminated(docs, _table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids in column ``pieces``."""
    return pieces.encode(docs, read_vocabulary(PIECE_MODEL))


def _filtered(docs: DataFrame, verdict, field: str) -> DataFrame:
    name = free_name(docs, "_verdict")
    return docs.withColumn(name, verdict).where(F.col(name)[field]).drop(name)
