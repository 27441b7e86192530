"""CLI entry point for corpus jobs: `python -m limitwatch.llm <job> <data_dir> [options]`."""

from limitwatch.cli import main

if __name__ == "__main__":
    main(
        packages=["llm"], purpose="Prepare a text corpus for training a language model."
    )
