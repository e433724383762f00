coalesce(regexp_full_match(chip_id, '[A-Z][0-9]+-[0-9]+(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'), false)
