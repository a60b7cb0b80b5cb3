SELECT message_id, record_no, link, focus_location FROM placed_news WHERE origin = 'feed'
