"""Report jobs: publishing, ledger handling and the catalogue of ready-made runs."""
