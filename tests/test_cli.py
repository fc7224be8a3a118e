import inspect
import json

import pyarrow.csv
import pytest
from tillcast.cli import main


def test_result_is_printed_or_saved_without_overwriting(
    spark, sample_dir, tmp_path, capsys
):
    main(["earliest_sales_preview", sample_dir])
    assert "row_no" in capsys.readouterr().out
    output_path = str(tmp_path / "top")
    save_args = [
        "earliest_sales_preview",
        sample_dir,
        "--rows",
        "3",
        "--save-to",
        output_path,
    ]
    main(save_args)
    assert spark.read.parquet(output_path).count() == 3
    with pytest.raises(Exception, match="already exists"):
        main(save_args)
