"""Nightly jobs: each reads its inputs from storage, writes its layer and reports what it wrote."""
