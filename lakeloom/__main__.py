"""Run a single data lake job: ``python -m lakeloom JOB CONFIG``."""

from lakeloom.cli import main

main()
