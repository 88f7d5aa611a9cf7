"""Every table-level job by name, for the command line and the test suite."""

from __future__ import annotations

from snapledger.plans import intake, reconcile, replay, scraped, stored
from snapledger.streaming import decode_stream, event_stream, sync_stream

JOBS = {
    # snapshots and scans
    "latest_snapshots": reconcile.latest_snapshots,
    "active_as_of": scraped.active_as_of,
    "snapshot_sources": scraped.snapshot_sources,
    "active_jobs": reconcile.active_jobs,
    "active_postedjobs": reconcile.active_postedjobs,
    # stage 1
    "scope_to_sources": reconcile.scope_to_sources,
    "snapshot_diff": reconcile.snapshot_diff,
    "new_rows": reconcile.new_rows,
    "vanished_rows": reconcile.vanished_rows,
    "stamp_new_rows": reconcile.stamp_new_rows_job,
    "sync_jobs": reconcile.sync_jobs,
    "sync_jobs_first_match": reconcile.sync_jobs_first_match,
    "jobs_change_feed": reconcile.jobs_change_feed,
    # stage 2
    "rank_newest_postings": reconcile.rank_newest_postings,
    "keep_latest": reconcile.keep_latest,
    "keep_first": reconcile.keep_first,
    "collect_group_urls": reconcile.collect_group_urls,
    "diff_published": reconcile.diff_published,
    "diff_by_url": reconcile.diff_by_url,
    "expire_published_by_url": reconcile.expire_published_by_url,
    "collateral_expiries": reconcile.collateral_expiries,
    "match_requests": reconcile.match_requests,
    "parse_match_responses": reconcile.parse_match_responses,
    "enrich_postings": reconcile.enrich_postings,
    "recover_issuers": reconcile.recover_issuers,
    "unmatched_requests": reconcile.unmatched_requests,
    "match_unanswered": reconcile.match_unanswered,
    "keep_earliest_ties": reconcile.keep_earliest_ties,
    "group_min_timestamp": reconcile.group_min_timestamp,
    "dropped_copies": reconcile.dropped_copies,
    "publication_trace": reconcile.publication_trace,
    "rematch_published": reconcile.rematch_published,
    "publish_jobs": reconcile.publish_jobs,
    "publish_with_matcher": reconcile.publish_with_matcher,
    "published_change_feed": reconcile.published_change_feed,
    "rebuild_postedjobs": reconcile.rebuild_postedjobs,
    "run_upsert": reconcile.run_upsert,
    # replays and streams
    "replay_snapshots": replay.replay_snapshots,
    "rebuild_jobs_history": replay.rebuild_jobs_history,
    "snapshot_change_counts": replay.snapshot_change_counts,
    "guarded_replay": replay.guarded_replay,
    "replay_upserts": replay.replay_upserts,
    "replay_run_summaries": replay.replay_run_summaries,
    "scheduled_runs": replay.scheduled_runs,
    "stream_decode_messages": decode_stream.stream_decode_messages,
    "stream_posting_events": event_stream.stream_posting_events,
    "stream_sync": sync_stream.stream_sync,
    # messages
    "unwrap_envelope": intake.unwrap_envelope,
    "route_upserts": intake.route_upserts,
    "decode_payloads": intake.decode_payloads,
    "normalize_timestamps": intake.normalize_timestamps,
    "ingest_messages": intake.ingest_messages,
    "rejected_messages": intake.rejected_messages,
    "redelivered_messages": intake.redelivered_messages,
    "payload_schema_drift": intake.payload_schema_drift,
    # scrape reports
    "batch_duplicates": scraped.batch_duplicates,
    "invisible_edits": scraped.invisible_edits,
    "issuer_variants": scraped.issuer_variants,
    "posted_date_profile": scraped.posted_date_profile,
    "posting_versions": scraped.posting_versions,
    "posting_lifetimes": scraped.posting_lifetimes,
    "posting_survival": scraped.posting_survival,
    "employer_openings": scraped.employer_openings,
    "returned_postings": scraped.returned_postings,
    "site_churn": scraped.site_churn,
    "late_snapshots": scraped.late_snapshots,
    "snapshot_size_drops": scraped.snapshot_size_drops,
    "partial_snapshot_expiries": scraped.partial_snapshot_expiries,
    "site_freshness": scraped.site_freshness,
    "dated_history": scraped.dated_history,
    "daily_open_postings": scraped.daily_open_postings,
    "approx_distinct_urls_per_site": scraped.approx_distinct_urls_per_site,
    "approx_lifetime_quantiles": scraped.approx_lifetime_quantiles,
    # stored-table audits
    "cross_site_reposts": stored.cross_site_reposts,
    "stale_active_versions": stored.stale_active_versions,
    "jobs_flag_audit": stored.jobs_flag_audit,
    "listing_coverage": stored.listing_coverage,
    "listing_pages": stored.listing_pages,
    "posted_dates": stored.posted_dates,
    "top_issuers": stored.top_issuers,
    "employer_groups": stored.employer_groups,
    "issuer_listing_conflicts": stored.issuer_listing_conflicts,
    "near_duplicate_descriptions": stored.near_duplicate_descriptions,
    "repost_groups": stored.repost_groups,
    "export_jobs_documents": stored.export_jobs_documents,
}
