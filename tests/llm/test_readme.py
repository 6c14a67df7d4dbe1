"""Test that the example in the package README runs."""

import re
from pathlib import Path

import askcast.llm


def test_readme_example_runs(spark, odd_corpus, capsys):
    readme = Path(askcast.llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace('"corpus/', f'"{odd_corpus}/'), {"spark": spark})
    assert "only showing top 20 rows" in capsys.readouterr().out
