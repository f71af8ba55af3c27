"""Command-line interface for the corpus jobs: `python -m changeledger.llm --help`."""

import argparse
import inspect

from changeledger.cli import call_job
from changeledger.llm import jobs
from changeledger.runtime import build_session


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = {
        name[4:]: job for name, job in vars(jobs).items() if name.startswith("run_")
    }
    parser = argparse.ArgumentParser(
        prog="changeledger.llm",
        epilog="\n".join(
            f"{name:17}{inspect.getdoc(job)}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder of corpus tables")
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    parser.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)

    result = call_job(
        jobs_by_name[args.job], build_session(args.master), args.input, args.set
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
