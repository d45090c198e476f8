"""Run one corpus query and store its result: ``python -m leadmill.llm <query> <tables> <output>``."""

import argparse

from leadmill.llm import queries
from leadmill.session import build_session
from leadmill.sources.outputs import write_parquet

_QUERIES = (
    queries.toxicity_scores,
    queries.benchmark_overlap,
    queries.source_mixture,
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    queries.embedding_neighbours,
    queries.archived_captures,
    queries.personal_data_spans,
    queries.document_licenses,
    queries.page_main_texts,
)

parser = argparse.ArgumentParser(prog="leadmill.llm", description=__doc__)
commands = parser.add_subparsers(required=True, metavar="query")
for query in _QUERIES:
    command = commands.add_parser(
        query.__name__, help=query.__doc__, description=query.__doc__
    )
    command.add_argument("tables", help="the folder that holds <table>.parquet")
    command.add_argument("output", help="where to write the result as Parquet")
    command.set_defaults(query=query)
arguments = parser.parse_args()
write_parquet(arguments.query(build_session(), arguments.tables), arguments.output)
