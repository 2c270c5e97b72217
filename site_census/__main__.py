"""Run one named query over an inventory folder.

    python -m site_census complete_table /data/inventory --out /data/out/complete
    python -m site_census domain_report /data/inventory --tld de --country DE --show 20
    python -m site_census import_list_folder /data/lists --out /data/out/names

The result is written as Parquet to ``--out`` (replacing it) or shown.
"""

from __future__ import annotations

import argparse
import inspect

from site_census.plans import incremental, queries
from site_census.session import build_session


def named_queries() -> dict:
    """Public query functions of the batch and incremental query modules."""
    out = {}
    for module in (queries, incremental):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "stream_home":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the query, and write or show its result."""
    catalog = named_queries()
    parser = argparse.ArgumentParser(prog="site_census", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", choices=sorted(catalog))
    parser.add_argument("base", help="folder holding the input tables as <name>.parquet (import_list_folder: the lists)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--partitions", type=int, default=400, help="initial shuffle partitions (adaptive execution coalesces)")
    parser.add_argument("--reset", action="store_true", help="incremental queries: start over with a new checkpoint")
    for option in ("tld", "registrar", "country"):
        parser.add_argument(f"--{option}", help=f"domain_report: {option} to report; '' for all")
    args = parser.parse_args(argv)
    query = catalog[args.query]
    chosen = {"reset": args.reset or None, "tld": args.tld, "registrar": args.registrar, "country": args.country}
    chosen = {name: value for name, value in chosen.items() if value is not None}
    for name in chosen:
        if name not in inspect.signature(query).parameters:
            parser.error(f"--{name} does not apply to {args.query}")
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    result = query(spark, args.base, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
