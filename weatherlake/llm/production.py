"""Settings and inputs shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from weatherlake.llm.mixing import MixConfig, cyclic_weights
from weatherlake.llm.packing import assemble_sequences, pack_pieces
from weatherlake.llm.texts import tokenizer_file
from weatherlake.llm.tokenizing import tokenize_into_chunks

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

MIX_CONFIG = MixConfig(cyclic_weights([3, 1, 2]), total_share=1.5, max_copies=2)

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

COUNTING_TOKENIZER = "piece_bpe_32k.model"

NUM_SHARDS = 24

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

EMBEDDING_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition the corpus if it has too few partitions to use the cluster; otherwise skip the shuffle."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if 2 * docs.rdd.getNumPartitions() <= parallelism
        else docs
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum in place of its token ids."""
    pieces = (
        _token_pieces(docs)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token ids and the document pieces they come from."""
    return assemble_sequences(pack_pieces(_token_pieces(docs), SEQUENCE_TOKENS))


def _token_pieces(docs: DataFrame) -> DataFrame:
    return tokenize_into_chunks(
        docs,
        tokenizer_file(PACKING_TOKENIZER),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT_ID,
    )
