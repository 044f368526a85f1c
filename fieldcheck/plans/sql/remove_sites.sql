-- Registry without the removed site.
SELECT site_order, site, db_file FROM site_registry WHERE site <> 'Anvil Hill'
