from pathlib import Path
from urllib.parse import urlparse

from tallystar.llm.staging import write_staging_table, working_space


def test_working_space_deletes_staging_files_and_keeps_result(spark):
    with working_space(spark) as persist_result:
        staged_df = write_staging_table(spark.range(5))
        result_df = persist_result(staged_df.filter("id > 2"))
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.exists() and result_df.count() == 2
