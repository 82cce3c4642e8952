import numpy as np
import pytest

from gristline.sources import stored
from gristline.sources.commits import Batch
from gristline.sources.models import (
    ModelNotFoundError,
    ModelStore,
    load_arrays,
    save_arrays,
)
from tests.support import table, collect_tuples

SCHEMA = "k int, v string"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_only_new_keys_are_appended(spark, tmp_path, file_format):
    target = stored.StoredTable(spark, str(tmp_path), SCHEMA, file_format)
    assert collect_tuples(target.read()) == []
    for rows in ([(1, "")], [(1, "changed"), (2, None)], [(2, "again")]):
        target.append_unseen(table(SCHEMA, rows), ["k"])
    assert collect_tuples(target.read()) == [(1, ""), (2, None)]
    target.append_unseen(table(SCHEMA, [(2, "new")]), ["k"], overwrite=True)
    assert collect_tuples(target.read()) == [(2, "new")]


def test_uncommitted_write_is_not_read_or_reused(spark, tmp_path):
    target = stored.StoredTable(spark, str(tmp_path), SCHEMA)

    def write_then_fail(path):
        table(SCHEMA, [(0, "partial")]).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        target.commit(write_then_fail, is_full=True)
    assert collect_tuples(
        target.read_or_build(lambda: table(SCHEMA, [(1, "whole")]))
    ) == [(1, "whole")]
    assert collect_tuples(target.read_or_build(pytest.fail)) == [(1, "whole")]


def test_upserts_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    target = stored.UpsertTable(spark, str(tmp_path), SCHEMA, ["k"])
    for batch_id, row in [
        (0, (1, "a")),
        (1, (2, "b")),
        (1, (2, "repeat")),
        (2, (1, "c")),
        (3, (3, "d")),
    ]:
        target.upsert(table(SCHEMA, [row]), Batch("some-stream", batch_id))
    assert collect_tuples(target.read()) == [(1, "c"), (2, "b"), (3, "d")]
    assert [
        commit.number for commit in stored.CommitFolder(spark, str(tmp_path)).current()
    ] == [2, 3]


def test_publish_overwrites_only_the_target_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    for version, weight in (("1.0", 1), ("2.0", 2), ("1.0", 3)):
        arrays = {
            "weights": np.full((2, 1), weight),
            "classes": np.array(["é"]),
            "unused": np.array([]),
        }
        store.publish(
            version, lambda path, arrays=arrays: save_arrays(spark, path, arrays)
        )
    v1_arrays, v2_arrays = (
        load_arrays(spark, store.path(version)) for version in ("1.0", "2.0")
    )
    assert (
        v1_arrays["weights"].tolist(),
        v2_arrays["weights"].tolist(),
        list(v1_arrays["classes"]),
    ) == (
        [[3], [3]],
        [[2], [2]],
        ["é"],
    )
    with pytest.raises(ModelNotFoundError, match="version 3.0"):
        store.path("3.0")
    with pytest.raises(ValueError):
        store.path("../1.0")
