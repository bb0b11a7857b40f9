SELECT id, current_record, valid_to FROM campaign_versions
WHERE current_record AND valid_to <> DATE '9999-12-31'
