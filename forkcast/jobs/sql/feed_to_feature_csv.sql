SELECT * FROM build_features_deployed(ingest_feed_pages)
