"""Smoke test for the README example."""

import re
from pathlib import Path

from askcast.sources.tables import RESPONSES
from tests.rows import learnable_responses, write_file


def test_readme_example_runs(spark, tmp_path, capsys):
    write_file(tmp_path / "landed/part.parquet", RESPONSES, learnable_responses(10))
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(re.sub(r'"(\w+)/"', rf'"{tmp_path}/\1"', example), {"spark": spark})
    assert "|prediction|" in capsys.readouterr().out
