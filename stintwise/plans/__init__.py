"""End-to-end jobs: each reads an input folder, writes its outputs and reports a run summary."""
