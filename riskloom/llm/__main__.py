"""Command-line interface for corpus jobs: ``python -m riskloom.llm COMMAND``."""

import argparse
from collections.abc import Sequence

from riskloom.commands import add_command, run_command
from riskloom.llm import jobs

JOBS = (
    jobs.drop_toxic,
    jobs.judge_quality,
    jobs.drop_near_duplicates,
    jobs.drop_repeated_words,
    jobs.mark_repeated_bytes,
    jobs.index_batch,
    jobs.list_indexed_repeats,
    jobs.drop_contaminated,
    jobs.fingerprint,
    jobs.encode,
    jobs.pack,
    jobs.shard,
)

_OPTION_HELP = {
    "benchmark": "location of items with an item_id and a text",
    "documents": "location of documents with a doc_id and a text",
    "index": "folder of a suffix index",
    "kept_share": "share of each language's documents to keep",
    "labels": "location of rows with a doc_id and a toxic of 0 or 1",
    "match_bytes": "length from which a repeated string is cut",
    "output": "new folder to write to",
    "percent": "Jaccard similarity from which documents are linked",
    "sections": "tasks that a new index is divided for; about one per 64 MB of text to come",
    "threshold": "score from which a document is toxic",
    "tokenizer": "name of a byte-level BPE tokenizer's JSON file",
    "tokenizer_dir": "folder of that file (default: TOKENIZER_DIR)",
    "trusted": "location of the texts to learn from",
    "window": "number of words from which a repeat is cut",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "riskloom.llm", description="Text corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        add_command(subparsers, job, _OPTION_HELP)
    run_command(**vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
