"""Command line: run one ranking round the way chained launches do.

    python -m meshrank <table-folder> <previous-snapshot|-> <output-folder> <round> [--tsv]

Round 1 starts from uniform scores and ignores the previous snapshot; any other
round number resumes from it. The session must name a shared checkpoint folder
(``spark.checkpoint.dir``), where the network tables are stored.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from meshrank.plans.rank_jobs import launch


def main(argv: list[str]) -> int:
    args = [a for a in argv if not a.startswith("--")]
    if len(args) != 4:
        print(__doc__, file=sys.stderr)
        return 2
    tables, previous, output, round_number = args
    spark = SparkSession.builder.appName("meshrank-round").getOrCreate()
    layout = "tsv" if "--tsv" in argv else "parquet"
    launch(spark, tables, None if previous == "-" else previous, output, int(round_number), table_layout=layout)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
