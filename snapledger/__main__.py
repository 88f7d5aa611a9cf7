"""Command line: run one job over a folder of tables and print or save its result.

    python -m snapledger list
    python -m snapledger run sync_jobs /data/tables [--show 20] [--out /data/out/sync]
"""

from __future__ import annotations

import argparse

from snapledger.plans.catalog import JOBS
from snapledger.session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="snapledger")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("tables_dir")
    r.add_argument("--master", default=None)
    r.add_argument("--show", type=int, default=20)
    r.add_argument("--out", default=None, help="write the result as Parquet here")
    a = p.parse_args(argv)
    if a.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(master=a.master)
    df = JOBS[a.job](spark, a.tables_dir)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=80)


if __name__ == "__main__":
    main()
