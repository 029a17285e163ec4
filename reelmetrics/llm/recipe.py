"""Production parameters shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.llm.byte_bpe import ByteBpe
from reelmetrics.llm.documents import valid_utf8_text
from reelmetrics.llm.mixing import Mixture, MixtureTarget, keyword_topic
from reelmetrics.llm.vocabularies import resolve_vocabulary_path
from reelmetrics.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def training_mixture() -> Mixture:
    """Return a 50% token mixture, smoothing sources the most, then languages, then topics."""
    return Mixture(
        {
            "topic": MixtureTarget(exponent=0.9),
            "lang": MixtureTarget(exponent=0.7),
            "source": MixtureTarget(exponent=0.5),
        },
        fraction=0.5,
        derived={"topic": keyword_topic(valid_utf8_text())},
    )


def load_training_tokenizer(spark: SparkSession) -> ByteBpe:
    """Load the byte-level BPE tokenizer from the vocabulary in ``$TOKENIZER_DIR``."""
    return ByteBpe(spark, resolve_vocabulary_path(RANKS_FILE))
