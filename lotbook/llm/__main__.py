"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from lotbook.llm import jobs
from lotbook.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and not name.startswith("_")
    and job is not jobs.read_documents
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the documents in a data directory."""
    parser = argparse.ArgumentParser(
        prog="lotbook.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder, not the screen",
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
