"""Entry point for the corpus CLI: `python -m crosstally.llm`."""

from crosstally.llm.cli import main

if __name__ == "__main__":
    main()
