feature_rows AS (
    SELECT id, try_cast(regexp_extract(split_part(id, '-', 2), '^[0-9]{1,18}$') AS BIGINT) AS subject_id,
           eeg.spectrum || ecg.spectrum || emg.spectrum AS features
    FROM latest_lines eeg JOIN latest_lines ecg USING (id) JOIN latest_lines emg USING (id)
    WHERE eeg.channel = 'EEG' AND ecg.channel = 'ECG' AND emg.channel = 'EMG'
      AND len(eeg.spectrum) = 250 AND len(ecg.spectrum) = 250 AND len(emg.spectrum) = 250
)
