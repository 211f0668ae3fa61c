"""Per-page jobs compared with small sequential models of their descriptions."""

import numpy as np
import pytest

from sievecraft.plans import  page_jobs


def test_answers_without_text_write_no_text(spark, sf001, monkeypatch):
    from sievecraft.plans import curate

    written = []

    def noting(df, job):
        written.append(set(df.columns))
        return real(df, job)

    real = curate.materialize
    monkeypatch.setattr(curate, "materialize", noting)
    monkeypatch.setattr(page_jobs, "materialize", noting)
    curate.run_summary_job(spark, sf001)
    page_jobs.quality_verdict_job(spark, sf001)
    assert len(written) == 2 and not any(c & {"content", "title", "hrefs"} for c in written)
    page_jobs.detect_language_job(spark, sf001)
    assert len(written) == 2
