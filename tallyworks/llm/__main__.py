"""Entry point for running the corpus commands via `python -m tallyworks.llm` or spark-submit."""

from tallyworks.llm.cli import main

if __name__ == "__main__":
    main()
