import shutil
from pathlib import Path

import pytest

from beatlens.cli import main
from beatlens.operators.validation import ValidationError
from beatlens.plans import places
from beatlens.plans.catalogue import JOBS
from beatlens.plans.releases import ReleaseStore
from beatlens.sources.tables import read_table
from tests.support import assert_same_table


@pytest.fixture
def folders(data_root, tmp_path):
    return ["--input", str(data_root / "sf0.001"), "--output", str(tmp_path)]


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    output_lines = capsys.readouterr().out.splitlines()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert output_lines[::2] == list(JOBS)
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_subsequent_run_reads_stored_searches(spark, data_root, tmp_path, folders):
    main(["run", "prepare_searches", *folders])
    main(["run", "top_wards", "--stored", str(tmp_path), *folders])
    expected_df = places.top_wards(spark, data_root / "sf0.001")
    assert_same_table(read_table(spark, f"{tmp_path}/top_wards"), expected_df)


def test_strict_mode_raises_validation_error(folders):
    with pytest.raises(ValidationError):
        main(["run", "validate_search_records", "--strict", *folders])


def test_stream_command_ingests_landing_files(spark, data_root, tmp_path, folders):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(data_root / "sf0.001" / "release_archives.parquet", landing_dir)
    main(["stream", "releases", "--landing", str(landing_dir), *folders])
    assert not ReleaseStore(spark, f"{tmp_path}/releases").files().isEmpty()
