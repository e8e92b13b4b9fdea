"""Build training shards from raw documents: drop toxic, duplicate and contaminated documents, then mix and shard.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the
last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from staylake.llm.corpus import read_table
from staylake.llm.decontamination import drop_contaminated
from staylake.llm.mixing import mix_sources
from staylake.llm.near_duplicates import drop_near_duplicates
from staylake.llm.sharding import shard_documents
from staylake.llm.toxicity import train_corpus_toxicity_model, drop_toxic
from staylake.storage import release, run_step


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus's labelled data. Null and empty texts are kept."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its temperature weight. Rows may be repeated; rows with no words are dropped."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`. Shards are balanced by byte size, and identical texts share a shard."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each stage's output as Parquet for the next to read.

    Intermediate outputs are released as soon as they are no longer needed, so copies of the corpus do not accumulate.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = run_step(stage, spark, docs, sf_dir)
        release(docs)
        docs = output_df
    return docs
