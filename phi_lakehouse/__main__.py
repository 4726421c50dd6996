"""``python -m phi_lakehouse JOB SOURCE_DIR``: run one job."""

from phi_lakehouse.cli import main

main()
