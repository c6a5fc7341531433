"""The command-line runner finds every job."""

from waveplan.cli import jobs, main


def test_every_report_is_a_job():
    names = set(jobs())
    for name in ("candidate_list", "wave_outsiders", "top_targets", "top_trustees", "sync_user_master",
                 "refresh_all_staging", "delegation_components", "stream_top_targets", "apply_wave_edits"):
        assert name in names


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    assert "candidate_list" in capsys.readouterr().out.split()
