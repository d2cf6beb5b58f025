"""Run one corpus query over a folder of tables and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.scratch import short_lived_results
from skyledger.session import build_session

COMMANDS = (
    queries.url_verdicts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.predicted_languages,
    queries.personal_data_spans,
    queries.deduplicated_lines,
    queries.duplicate_classes,
    queries.benchmark_overlap,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result. Raises if the output path already exists."""
    parser = ArgumentParser(prog="skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"corpus {args.query.__name__}")
    with short_lived_results():
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
