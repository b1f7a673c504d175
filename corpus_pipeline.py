"""Five-stage pipeline that converts raw documents into shuffled token shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages but the last preserve the input schema. Handling
of nulls, duplicate rows and empty tables is documented on the operator that each stage calls.

``run`` executes the stages in scratch storage. The command line entry point calls ``run_pipeline``,
which persists each stage's output so that an interrupted run can be resumed.
"""

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceloom.llm.corpus import restore_write_order, read_table, stored_steps
from priceloom.llm.decontamination import drop_contaminated
from priceloom.llm.digests import token_digests
from priceloom.llm.mixing import Mixture, mix_sources
from priceloom.llm.near_duplicates import drop_near_duplicates
from priceloom.llm.quality_rules import drop_low_quality
from priceloom.llm.queries import EOS_TOKEN_ID
from priceloom.llm.resuming import fingerprint_inputs, write_once
from priceloom.llm.token_shards import read_token_shards, write_token_shards
from priceloom.llm.tokenizer import Encoder
from priceloom.session import build_session
from priceloom.workspace import make_unique_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

log = logging.getLogger("priceloom.llm.pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, mixture: Mixture = Mixture()
) -> DataFrame:
    """Sample a shuffled corpus; by default one epoch, with each source weighted by sqrt(size)."""
    return mix_sources(docs, mixture)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to a new shared directory; return each row's file, position and checksum.

    The shuffled order is preserved, since sorting by id would make a document's copies adjacent.
    """
    shard_dir = make_unique_path(spark, "tokens")
    write_token_shards(restore_write_order(docs), shard_dir, Encoder(), EOS_TOKEN_ID)
    return token_digests(read_token_shards(spark, shard_dir))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with stored_steps(spark) as steps:
            docs = steps.keep(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str,
    encoder: Encoder,
    end_id: int,
    mixture: Mixture = Mixture(),
) -> str:
    """Run all stages, persisting outputs under ``output_dir``; return the token shard directory.

    A rerun skips completed stages. Changing the input files creates a new version alongside the old
    one. Changing the mixture reuses the filtered documents, and changing the tokenizer or
    ``end_id`` reruns only the last stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    version_dir = f"{output_dir}/{fingerprint_inputs(docs, read_table(spark, sf_dir, 'benchmark'))}"
    *document_stages, (final_stage_name, _) = STAGES
    for name, stage in document_stages:
        if stage is mix:
            stage = partial(mix, mixture=mixture)
            version_dir = f"{version_dir}/mixture-{mixture.version}"
        write = partial(_write_stage, stage, docs, sf_dir)
        docs = spark.read.parquet(write_once(spark, f"{version_dir}/{name}", write))
        log.info("%s leaves %d documents", name, docs.count())
    write = partial(
        write_token_shards, restore_write_order(docs), encoder=encoder, end_id=end_id
    )
    return write_once(
        spark, f"{version_dir}/{final_stage_name}/{encoder.version}-{end_id}", write
    )


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> None:
    stage(docs.sparkSession, docs, sf_dir).write.parquet(path)


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def main() -> None:
    """Build a corpus from command line arguments and print the token shard directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled token files."
    )
    parser.add_argument(
        "--input", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="shared folder; give it again to resume"
    )
    parser.add_argument(
        "--tokenizer", help="tokenizer file; by default one from TOKENIZER_DIR"
    )
    parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    parser.add_argument(
        "--weights",
        nargs="+",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
        help="other sources are left out; by default each weighs the square root of its size",
    )
    parser.add_argument(
        "--epochs", type=float, default=1.0, help="output size over filtered size"
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="decides repetitions and order"
    )
    args = parser.parse_args()
    weights = dict(args.weights) if args.weights else None
    mixture = Mixture(weights, epochs=args.epochs, seed=args.seed)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("priceloom").setLevel(logging.INFO)
    encoder = Encoder(args.tokenizer)
    with build_session("corpus-pipeline") as spark:
        print(
            run_pipeline(spark, args.input, args.output, encoder, args.end_id, mixture)
        )


if __name__ == "__main__":
    main()
