"""Test which staged files are safe to purge. All payloads, including corrupt ones, are synthetic."""

from pathlib import Path

from feedweir.plans.purge import verify_staged_files
from feedweir.schemas import RAW_DOCUMENTS
from tests.helpers import T0, create_df, write_file, collect_tuples

# Filename -> (file content, raw documents as (payload, sync state), expected outcome).
FILES = {
    "new": ("[1]", [], "not_loaded"),
    "waiting": ("[1]", [("[1]", "N"), ("[1]", "P")], "pending"),
    "_feed/same": ("[1]", [("[1]", "Y")], "verified"),
    "respelt": (
        '[{"b":1e2, "a":"\\u00e9"}, -0]',
        [('[{"a":"é","b":100.0},0]', "Y")],
        "verified",
    ),
    "loaded twice": ("[2]", [("[1]", "Y"), (" [2]", "Y")], "verified"),
    "equal but unsynced": ("[2]", [("[1]", "Y"), ("[2]", "N")], "differs"),
    "past a double": ("[9007199254740993]", [("[9007199254740992]", "Y")], "differs"),
    "other type": ('[1, "1"]', [("[true, 1]", "Y")], "differs"),
    "reordered": ("[1, 2]", [("[2, 1]", "Y")], "differs"),
    "no JSON": ("[1] x", [("[1] x", "Y"), ("[1]", "Y")], "differs"),
}


def test_only_files_matching_a_synced_document_are_verified(spark, warehouse):
    documents = [
        (payload, filename, state)
        for filename, case in FILES.items()
        for payload, state in case[1]
    ]
    with warehouse.change() as txn:
        rows = [(n, *document, T0) for n, document in enumerate(documents)]
        txn.append(RAW_DOCUMENTS, create_df(spark, RAW_DOCUMENTS, rows))
    paths = [
        write_file(warehouse.stage_dir, filename, case[0])
        for filename, case in FILES.items()
    ]
    paths.append(write_file(warehouse.stage_dir, "empty", ""))

    files_df = verify_staged_files(warehouse.snapshot(), warehouse.stage_dir)
    outcomes = sorted(collect_tuples(files_df, "filename", "outcome"))
    assert outcomes == sorted((filename, case[2]) for filename, case in FILES.items())
    assert all(map(Path.exists, paths))
