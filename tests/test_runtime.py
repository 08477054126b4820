from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from tillhouse.files import ScratchFolder
from tillhouse.runtime import apply_job_settings, scratch_folder, run_concurrently


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with ScratchFolder(spark, str(tmp_path), "test") as folder:
        (folder / "note").publish("temporary")
        assert Path(folder.path).parent == tmp_path
    assert [entry.name for entry in tmp_path.iterdir()] == ["precious"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=sc), "test")


def test_job_settings_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "12345")
    apply_job_settings(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_concurrent_jobs_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_job(name: str) -> tuple[str, str]:
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert run_concurrently(spark, lambda: run_job("a"), lambda: run_job("b")) == [
        ("yes", "a"),
        ("yes", "b"),
    ]
