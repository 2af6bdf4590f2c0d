"""Queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, size

from weatherlake.llm import production
from weatherlake.llm.exact_dedup import exact_duplicates
from weatherlake.llm.language_id import identify_languages, train_language_profiles
from weatherlake.llm.maxent import score_documents, train_language_model
from weatherlake.llm.maxscore import quantize_embeddings, top_k_search
from weatherlake.llm.mixing import mix_sources
from weatherlake.llm.production import ensure_parallelism, read_corpus_table
from weatherlake.llm.sharding import read_shards, write_shards
from weatherlake.llm.simhash import find_near_duplicates
from weatherlake.llm.texts import text_or_empty, tokenizer_file
from weatherlake.llm.token_counts import count_tokens, load_unigram_pieces
from weatherlake.llm.url_filter import apply_url_rules, create_url_rules
from weatherlake.session import new_work_dir


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = find_near_duplicates(
        ensure_parallelism(_read_documents(spark, sf_dir)),
        shingle_words=production.SHINGLE_WORDS,
        max_distance=production.MAX_BIT_DISTANCE,
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a maximum-entropy model, holding out one of seven folds from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(ensure_parallelism(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    return exact_duplicates(_read_documents(spark, sf_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin-pack the tokenized documents into training sequences."""
    return production.packing_manifest(
        ensure_parallelism(_read_documents(spark, sf_dir))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to size-balanced shards and return a manifest of the written rows."""
    output_dir = new_work_dir(spark, "shards")
    write_shards(_read_documents(spark, sf_dir), output_dir, production.NUM_SHARDS)
    return read_shards(spark, output_dir).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        col("shard").cast("int"),
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document to meet the target source weights."""
    mix = mix_sources(_read_documents(spark, sf_dir), production.MIX_CONFIG)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from profile training."""
    docs = ensure_parallelism(_read_documents(spark, sf_dir))
    held_out = _is_held_out(folds=4)
    languages = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    span_count = size("spans").alias("n_spans")
    return languages.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", span_count
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens with a unigram model built from a public vocabulary."""
    pieces = load_unigram_pieces(tokenizer_file(production.COUNTING_TOKENIZER))
    return count_tokens(ensure_parallelism(_read_documents(spark, sf_dir)), pieces)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page according to the longest matching URL rule."""
    return apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"),
        create_url_rules(spark, production.URL_RULES),
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, sf_dir, "embeddings"), production.EMBEDDING_SCALE
    )
    queries = vectors.filter(col("vec_id") % production.QUERY_ID_STEP == 0)
    return top_k_search(queries, vectors, production.NUM_NEIGHBOURS)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold (index 2). Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
