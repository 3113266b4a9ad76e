"""Entry point for ``python -m tidemark.llm`` and ``spark-submit``."""

from tidemark.llm.cli import main

main()
