"""Small input tables that cover many edge cases.

All names, addresses and texts in this package are synthetic test data, and the malformed files are intentional.
"""

from random import Random

from tests.samples import documents, notebooks, repos


def make_edge_case_tables(seed):
    """Generate rows for every input table by sampling from pools of edge-case values."""
    rng = Random(seed)
    tables = repos.make_repo_tables(
        rng, notebooks.notebook_family
    ) | documents.make_document_tables(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
