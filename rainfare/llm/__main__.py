"""Run one operator with ``python -m rainfare.llm`` or ``spark-submit rainfare/llm/__main__.py``."""

from rainfare.llm.cli import main

if __name__ == "__main__":
    main()
