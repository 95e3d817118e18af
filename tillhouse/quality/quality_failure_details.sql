select * exclude (offends) from rule_tallies where offends
