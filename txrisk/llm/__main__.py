"""Run a corpus query over a data folder and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txrisk.jobs.paths import overwrites
from txrisk.llm.queries import QUERIES
from txrisk.plans.catalog import Query
from txrisk.session import get_session
from txrisk.sources.tables import write_table
from txrisk.sources.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m txrisk.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:26}{inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="QUERY")
    parser.add_argument("--data", required=True, metavar="PATH")
    parser.add_argument("--target", required=True, metavar="PATH")
    args = parser.parse_args(argv)
    _write_query_result(
        get_session(f"txrisk {args.name}"),
        queries_by_name[args.name],
        args.data,
        args.target,
    )


@overwrites("target")
def _write_query_result(
    spark: SparkSession, query: Query, data: str, target: str
) -> None:
    with scratch_scope(spark):
        write_table(query(spark, data), target)


if __name__ == "__main__":
    main()
