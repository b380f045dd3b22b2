"""Five-stage `floorcast.llm` pipeline that turns raw documents into packed training sequences.

Every stage reads each document's text in full. A long text takes tens of times its size in task
memory, which is the only limit on document length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorcast.llm import jaccard, mixing, packing, pii, queries
from floorcast.operators.execution import new_scratch_path
from floorcast.operators.frames import with_expressions
from floorcast.storage.files import FileSystemClient


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model fitted on the labels in `sf_dir`.

    Null text is treated as empty, duplicate rows are scored independently, and the threshold is
    inclusive. All columns are preserved. Empty input returns an empty DataFrame.
    """
    return queries.fit_quality_model(spark, sf_dir).keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the full row with the smallest id in each cluster.

    Null and empty texts never match other documents and are kept. Duplicate ids are kept once and
    null ids are dropped. Empty input returns an empty DataFrame.
    """
    return jaccard.drop_near_duplicates(docs)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, then recompute `n_chars`.

    All rows and columns are preserved, including duplicate rows, and null text stays null. Empty
    input returns an empty DataFrame.
    """
    return with_expressions(pii.sanitise(docs), n_chars="bigint(length(text))")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights.

    A null source is treated as a separate source, and null text has zero words. Duplicate ids count
    once and null ids are dropped. Ties are broken with a fixed seed, so runs are reproducible.
    Copies of a document are identical in all columns. Empty input returns an empty DataFrame.
    """
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))
    return mixing.apply_mix_plan(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and each document copy's position.

    Every row is packed, including those with a null id. Null text is encoded as just the end token.
    Ties in length are broken by a hash of the ids. All other columns are dropped. Empty input
    returns an empty DataFrame.
    """
    return packing.build_training_sequences(
        docs, queries.corpus_vocabulary(), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("personal_data", sanitise),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the input files' paths, sizes and modification times."""
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    files_df = spark.read.load(input_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training sequences.

    Each stage is written as Parquet to `<output>/<input_fingerprint>/<name>`. `output` defaults to
    a new directory under the shared checkpoint directory. Rerunning with the same `output` resumes
    an interrupted run by skipping completed stages, unless the input has changed.
    """
    run_dir = f"{output or new_scratch_path(spark, 'corpus')}/{compute_input_fingerprint(spark, sf_dir)}"
    fs = FileSystemClient(spark, run_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = f"{run_dir}/{name}"
        if not fs.exists(stage_path):
            temp_path = new_scratch_path(spark, f"_{name}", run_dir)
            stage(spark, docs, sf_dir).write.parquet(temp_path)
            fs.move(temp_path, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
