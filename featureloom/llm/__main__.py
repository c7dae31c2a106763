"""Command-line entry point for the corpus jobs: ``python -m featureloom.llm JOB``."""

from featureloom.cli import main
from featureloom.llm.queries import JOBS

main(jobs={function.__name__: function for function in JOBS})
