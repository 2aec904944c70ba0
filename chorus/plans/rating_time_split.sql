-- uses: valid_ratings
SELECT user_id, item_id, rating, ts_epoch, source, split FROM split_ratings
