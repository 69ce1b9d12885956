-- The whole stored block list.
SELECT ip, block_date FROM block_list
