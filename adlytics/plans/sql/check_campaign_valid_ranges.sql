SELECT id, valid_from, valid_to FROM campaign_versions WHERE valid_from >= valid_to
