"""Command line for the corpus jobs: ``python -m modelyard.llm JOB DATA_DIR [options]``."""

from modelyard.__main__ import main

if __name__ == "__main__":
    main(packages=["modelyard.llm"])
