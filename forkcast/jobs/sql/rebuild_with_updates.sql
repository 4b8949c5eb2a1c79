SELECT * FROM build_features_deployed(merge_inspection_updates)
