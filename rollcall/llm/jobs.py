"""Corpus jobs that run each operator with its production parameters on a directory of tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has a ``quality`` label (0 or 1) for a
subset of the documents; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import (
    exact,
    extraction,
    language,
    licenses,
    mixing,
    packing,
    quality,
    scoring,
    simhash,
    substrings,
    unigram,
)
from rollcall.llm.license_templates import FAMILY_NAMES
from rollcall.llm.rows import ROW_KEY, with_row_key
from rollcall.llm.subwords import SubwordTokenizer
from rollcall.sources.files import HadoopPath
from rollcall.sources.tables import table_path


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash of three-word shingles differs in at most two bits."""
    groups = simhash.find_near_duplicate_groups(
        _read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in a document with a smaller id, and hash the remaining text."""
    return substrings.remove_duplicate_substrings(
        _read_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept."""
    return exact.find_exact_duplicate_groups(_read_table(spark, data_dir))


def content_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they are long enough, not repetitive, and at least half content lines.

    The line labeller is trained on ``labels`` if that table exists, and otherwise uses its default weights.
    """
    docs = _read_table(spark, data_dir)
    labeller = quality.PRIOR_CRF
    if HadoopPath(spark, table_path(data_dir, "labels")).exists():
        labeller = quality.fit_line_labeller(
            docs, _read_table(spark, data_dir, "labels")
        )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality.evaluate_quality(docs, labeller).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with a checksum of its token ids."""
    pieces = packing.pack(
        _read_table(spark, data_dir), SubwordTokenizer(tokenizer), window=1024, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Score every document with a self-attention model and a unigram model, both trained on 90% of the corpus."""
    docs = with_row_key(_read_table(spark, data_dir))
    held_out = _is_in_fold(0, of=10)
    subword_tokenizer = SubwordTokenizer(tokenizer)
    base_scores = unigram.compute_unigram_scores(
        docs, unigram.count_words(docs.filter(~held_out))
    )
    tokenized = scoring.tokenize(docs, subword_tokenizer, trains=~held_out)
    scores = scoring.score(tokenized, scoring.train(tokenized, subword_tokenizer))
    doc_splits = docs.select(*ROW_KEY, "doc_id", held_out.alias("held_out"))
    output_cols = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return (
        doc_splits.join(base_scores, ROW_KEY).join(scores, ROW_KEY).select(*output_cols)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` only cover name matches for the four main license families.
    """
    docs = _read_table(spark, data_dir)
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return licenses.scan_licenses(docs, licenses.build_index(docs)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _concat_distinct_labels(base_matches["label"]).alias("base_labels"),
        _concat_distinct_labels(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, with a quarter of the documents held out of training."""
    docs = _read_table(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, using per-host templates inferred from all pages."""
    pages = _read_table(spark, data_dir, "pages")
    texts = extraction.extract_text(pages, extraction.infer_templates(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size."""
    docs = _read_table(spark, data_dir).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    resampled = mixing.replicate(
        docs, mixing.compute_sampling_rates(docs, exponent=0.5)
    )
    return resampled.select("row.*", "copy", "target_weight", "rate", "shuffle_key")


def _read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
