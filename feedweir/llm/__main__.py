"""CLI entry point for the corpus jobs: `python -m feedweir.llm`."""

from feedweir.llm.cli import main

if __name__ == "__main__":
    main()
